WITH readings AS ${ranged_readings}
SELECT 'condition' AS filter_name, condition_name AS choice FROM readings
UNION SELECT 'country', country_name FROM readings
UNION SELECT 'city', city_name FROM readings
UNION SELECT 'temp_range', temp_range FROM readings
