-- The facts whose date, condition, city and country are all known.
SELECT *
FROM fact_observation
JOIN dim_date USING (date_id)
JOIN dim_conditions USING (condition_id)
JOIN dim_city USING (city_id)
JOIN dim_country USING (country_id)
