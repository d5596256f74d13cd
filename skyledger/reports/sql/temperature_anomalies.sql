WITH readings AS (SELECT *, month(full_date) AS season FROM ${measured_readings}), normals AS (
    SELECT city_name, season, avg(temp) AS normal_temp, stddev_samp(temp) AS normal_stddev
    FROM readings
    GROUP BY city_name, season
    HAVING count(*) >= 20 AND min(temp) < max(temp)
)
SELECT city_name, full_date, temp, normal_temp, normal_stddev,
       (temp - normal_temp) / normal_stddev AS z_score
FROM readings JOIN normals USING (city_name, season)
WHERE round(abs(z_score), 6) >= 3
