WITH held AS (
    SELECT city_name AS city, full_date AS date, temperature_id
    FROM fact_observation JOIN dim_date USING (date_id) JOIN dim_city USING (city_id)
), changes AS (
    SELECT run_date,
           temperature_id IS NULL
               AND run_date = min(run_date) OVER (PARTITION BY city, date) AS is_insert
    FROM (SELECT DISTINCT run_date, city, date FROM ${loadable_reports})
    LEFT JOIN held USING (city, date)
), runs AS (
    SELECT run_date, count(*) FILTER (is_insert) AS inserted_count,
           count(*) FILTER (NOT is_insert) AS updated_count
    FROM (SELECT DISTINCT run_date FROM api_responses) LEFT JOIN changes USING (run_date)
    GROUP BY run_date
)
SELECT *, (SELECT count(*) FROM fact_observation)
              + (sum(inserted_count) OVER (ORDER BY run_date))::BIGINT AS fact_rows
FROM runs
