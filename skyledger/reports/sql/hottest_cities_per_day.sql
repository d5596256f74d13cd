SELECT country_name, full_date,
       (row_number() OVER (
           PARTITION BY country_name, full_date ORDER BY temp DESC, city_name
       ))::INTEGER AS temp_rank,
       city_name, temp, condition_name
FROM ${measured_readings}
QUALIFY temp_rank <= 3
