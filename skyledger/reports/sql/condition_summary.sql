SELECT condition_name, count(*) AS record_count, count(DISTINCT city_name) AS city_count,
       count(*) / sum(count(*)) OVER () AS share, avg(known_temp) AS avg_temp,
       min(known_temp) AS min_temp, max(known_temp) AS max_temp
FROM ${ranged_readings}
GROUP BY condition_name
