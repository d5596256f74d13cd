WITH holes AS (
    SELECT city, DATE '2024-01-01' + unnest(range(366))::INTEGER AS date FROM tracked_cities
    EXCEPT
    SELECT city_name, full_date
    FROM fact_observation JOIN dim_date USING (date_id) JOIN dim_city USING (city_id)
    WHERE NOT isnan(temp)
), stretches AS (
    SELECT *, date - (row_number() OVER (PARTITION BY city ORDER BY date))::INTEGER AS stretch
    FROM holes
), requests AS (
    SELECT *, (date - min(date) OVER (PARTITION BY city, stretch)) // 5 AS request FROM stretches
)
SELECT city, min(date) AS start_date, max(date) AS end_date, count(*)::INTEGER AS day_count
FROM requests
GROUP BY city, stretch, request
