SELECT city_name,
       count(*) FILTER (is_weekend) AS weekend_count,
       avg(temp) FILTER (is_weekend) AS weekend_avg,
       count(*) FILTER (NOT is_weekend) AS weekday_count,
       avg(temp) FILTER (NOT is_weekend) AS weekday_avg,
       weekend_avg - weekday_avg AS temp_difference
FROM ${measured_readings}
WHERE is_weekend IS NOT NULL
GROUP BY city_name
