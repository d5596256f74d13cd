-- The staged rows with a temperature whose date, city and conditions the dimensions hold.
SELECT id, city, date, temp, date_id, city_id, condition_id
FROM stage_observation
JOIN dim_date ON full_date = date
JOIN dim_city ON city_name = city
JOIN dim_conditions ON condition_name = conditions
WHERE temp IS NOT NULL
