WITH RECURSIVE sweeps AS (
    SELECT 0 AS sweep, city_name, country_name, full_date, temp,
           0::DOUBLE AS level, 0::DOUBLE AS city_offset
    FROM ${measured_readings}
    UNION ALL
    SELECT *, avg(temp - level) OVER (PARTITION BY city_name)
    FROM (
        SELECT sweep + 1, city_name, country_name, full_date, temp,
               avg(temp - city_offset) OVER (PARTITION BY country_name, full_date) AS level
        FROM sweeps
        WHERE sweep < 10
    )
)
SELECT city_name, country_name, count(*) AS reading_count, any_value(city_offset) AS city_offset,
       sqrt(avg((temp - level - sweeps.city_offset) ** 2)) AS residual_rms
FROM sweeps
WHERE sweep = 10
GROUP BY city_name, country_name
