SELECT condition_name, country_name, temp_range, count(DISTINCT city_name) AS city_count,
       count(*) AS record_count, avg(known_temp) AS avg_temp
FROM ${ranged_readings}
GROUP BY CUBE (condition_name, country_name, temp_range)
HAVING count(*) > 0
