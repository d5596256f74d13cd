WITH steps AS (
    SELECT city_id, full_date,
           full_date - lag(full_date) OVER (PARTITION BY city_id ORDER BY full_date) - 1 AS gap
    FROM fact_observation JOIN dim_date USING (date_id)
    WHERE NOT isnan(temp)
)
SELECT city_name, city_name IN (SELECT city FROM tracked_cities) AS is_tracked,
       min(full_date) AS first_date, max(full_date) AS last_date, count(full_date) AS days_held,
       coalesce(sum(gap), 0)::BIGINT AS days_missing, coalesce(max(gap), 0) AS longest_gap
FROM (SELECT city_name FROM dim_city UNION SELECT city FROM tracked_cities)
LEFT JOIN dim_city USING (city_name)
LEFT JOIN steps USING (city_id)
GROUP BY city_name
