WITH RECURSIVE readings AS MATERIALIZED (
    SELECT city_name, full_date, temp,
           row_number() OVER (PARTITION BY city_name ORDER BY full_date) AS place
    FROM ${measured_readings}
), curve AS (
    SELECT *, temp AS smoothed_temp FROM readings WHERE place = 1
    UNION ALL
    SELECT later.*,
           later.temp + pow(0.7, later.full_date - curve.full_date) * (smoothed_temp - later.temp)
    FROM curve
    JOIN readings later ON later.city_name = curve.city_name AND later.place = curve.place + 1
)
SELECT city_name, full_date, temp, smoothed_temp FROM curve
