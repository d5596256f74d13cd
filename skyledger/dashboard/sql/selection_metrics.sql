SELECT count(DISTINCT city_name) AS city_count, count(*) AS record_count,
       avg(known_temp) AS avg_temp,
       if(record_count = 0, '–', coalesce(printf('%.2f', avg_temp), 'nan')) AS avg_text
FROM ${selected_readings}
