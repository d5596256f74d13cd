WITH calls AS (SELECT DISTINCT response_id, city, run_date, status_code FROM api_responses)
SELECT run_date, count(*) AS call_count, count(*) FILTER (status_code <> 200) AS failed_count,
       count(DISTINCT city) FILTER (status_code = 200) AS cities_answered,
       (SELECT count(DISTINCT city) FROM tracked_cities
        WHERE city NOT IN (
            SELECT city FROM calls WHERE run_date = run.run_date AND status_code = 200
        )) AS cities_missed,
       (SELECT status_code FROM calls WHERE run_date = run.run_date AND status_code <> 200
        GROUP BY status_code ORDER BY count(*) DESC, status_code LIMIT 1) AS top_error
FROM calls run
GROUP BY run_date
