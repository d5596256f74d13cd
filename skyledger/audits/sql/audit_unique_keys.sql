WITH rules (table_name, key_columns, key_values) AS (
    SELECT 'dim_date', 'date_id', list(date_id::VARCHAR) FROM dim_date
    UNION ALL SELECT 'dim_date', 'full_date', list(full_date::VARCHAR) FROM dim_date
    UNION ALL SELECT 'dim_country', 'country_id', list(country_id::VARCHAR) FROM dim_country
    UNION ALL SELECT 'dim_country', 'country_name', list(country_name) FROM dim_country
    UNION ALL SELECT 'dim_city', 'city_id', list(city_id::VARCHAR) FROM dim_city
    UNION ALL SELECT 'dim_city', 'city_name', list(city_name) FROM dim_city
    UNION ALL SELECT 'dim_conditions', 'condition_id', list(condition_id::VARCHAR)
              FROM dim_conditions
    UNION ALL SELECT 'dim_conditions', 'condition_name', list(condition_name) FROM dim_conditions
    UNION ALL SELECT 'fact_observation', 'temperature_id', list(temperature_id::VARCHAR)
              FROM fact_observation
    UNION ALL SELECT 'fact_observation', 'date_id,city_id', list(date_id || ',' || city_id)
              FROM fact_observation
    UNION ALL SELECT 'stage_observation', 'id', list(id::VARCHAR) FROM stage_observation
    UNION ALL SELECT 'stage_observation', 'city,date', list(city || ',' || date)
              FROM stage_observation
), holders AS (
    SELECT table_name, key_columns, count(key_value) AS n
    FROM (SELECT table_name, key_columns, unnest(key_values) AS key_value FROM rules)
    GROUP BY table_name, key_columns, key_value
    HAVING n > 1
)
SELECT table_name, key_columns, row_count, count(n) AS repeated_keys,
       coalesce(sum(n - 1), 0)::BIGINT AS surplus_rows
FROM (SELECT table_name, key_columns, coalesce(len(key_values), 0) AS row_count FROM rules)
LEFT JOIN holders USING (table_name, key_columns)
GROUP BY ALL
