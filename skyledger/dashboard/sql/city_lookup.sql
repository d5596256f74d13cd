SELECT full_date, city_name, country_name, condition_name, description, temp
FROM ${readings}
WHERE city_name = 'Quorvenna'
