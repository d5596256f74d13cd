WITH readings AS ${ranged_readings}, cells AS (
    SELECT country_name, unnest(['Unknown', '<10°C', '10–20°C', '20–30°C', '≥30°C']) AS temp_range,
           count(*) AS total
    FROM readings
    GROUP BY country_name
)
SELECT country_name, temp_range, count(temperature_id) AS record_count,
       count(temperature_id) / total AS share
FROM cells LEFT JOIN readings USING (country_name, temp_range)
GROUP BY country_name, temp_range, total
