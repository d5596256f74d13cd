SELECT city_name, full_date, temp, (count(*) OVER recent)::INTEGER AS window_count,
       avg(temp) OVER recent AS window_avg
FROM ${measured_readings}
WINDOW recent AS (PARTITION BY city_name ORDER BY full_date RANGE INTERVAL 4 DAYS PRECEDING)
