SELECT city_name, count(*) AS reading_count, quantile_cont(temp, 0.1) AS p10,
       quantile_cont(temp, 0.5) AS p50, quantile_cont(temp, 0.9) AS p90
FROM ${measured_readings}
GROUP BY city_name
