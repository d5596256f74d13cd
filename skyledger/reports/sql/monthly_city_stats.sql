SELECT city_name, month_start, count(*) AS reading_count, avg(temp) AS avg_temp,
       min(temp) AS min_temp, max(temp) AS max_temp, stddev_samp(temp) AS stddev_temp
FROM ${measured_readings}
GROUP BY city_name, month_start
