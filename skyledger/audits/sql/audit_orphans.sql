SELECT *
FROM (
    SELECT 'dim_city', 'country_id', city_id, country_id
    FROM dim_city ANTI JOIN dim_country USING (country_id)
    UNION ALL SELECT 'fact_observation', 'date_id', temperature_id, date_id
    FROM fact_observation ANTI JOIN dim_date USING (date_id)
    UNION ALL SELECT 'fact_observation', 'city_id', temperature_id, city_id
    FROM fact_observation ANTI JOIN dim_city USING (city_id)
    UNION ALL SELECT 'fact_observation', 'condition_id', temperature_id, condition_id
    FROM fact_observation ANTI JOIN dim_conditions USING (condition_id)
) unmatched (table_name, column_name, row_id, missing_id)
WHERE missing_id IS NOT NULL
