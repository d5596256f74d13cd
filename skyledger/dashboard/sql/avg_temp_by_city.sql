SELECT *, rank() OVER (
           ORDER BY if(isnan(avg_temp), NULL, round(avg_temp, 9)) DESC NULLS LAST
       ) AS temp_rank
FROM (SELECT city_name, avg(known_temp) AS avg_temp FROM ${ranged_readings} GROUP BY city_name)
ORDER BY temp_rank, city_name
