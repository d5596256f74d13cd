SELECT date_trunc('hour', fetched_at) AS window_start, count(*) AS call_count,
       count(*) FILTER (status_code <> 200) AS failed_count,
       failed_count / call_count AS failure_rate
FROM (SELECT DISTINCT response_id, fetched_at, status_code FROM api_responses)
GROUP BY window_start
