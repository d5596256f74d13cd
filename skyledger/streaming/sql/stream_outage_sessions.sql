WITH marked AS (
    SELECT *, fetched_at > lag(fetched_at) OVER (PARTITION BY city ORDER BY fetched_at)
                  + INTERVAL 36 HOURS AS starts_anew
    FROM (SELECT DISTINCT response_id, city, fetched_at FROM api_responses WHERE status_code <> 200)
), numbered AS (
    SELECT *, count(*) FILTER (starts_anew) OVER (PARTITION BY city ORDER BY fetched_at) AS outage
    FROM marked
)
SELECT city, min(fetched_at) AS first_failure, max(fetched_at) AS last_failure,
       count(*) AS failure_count
FROM numbered
GROUP BY city, outage
