SELECT city_name, country_name, count(*) AS reading_count,
       list(struct_pack(full_date, temp := known_temp, condition_name) ORDER BY full_date) AS days
FROM ${ranged_readings}
GROUP BY city_name, country_name
