SELECT full_date, year, month, day, weekday, is_weekend, city_name, country_name, condition_name,
       description, temp, insert_time
FROM ${readings}
