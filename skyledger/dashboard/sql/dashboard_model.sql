SELECT temperature_id, temp, full_date, city_name, country_name, condition_name, temp_range
FROM ${ranged_readings}
