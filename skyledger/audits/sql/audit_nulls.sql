WITH counts (table_name, row_count, nan_temps, filled) AS (
    SELECT 'stage_observation', count(*), count(*) FILTER (isnan(temp)),
           (SELECT to_json(c) FROM (SELECT count(COLUMNS(*)) FROM stage_observation) c)
    FROM stage_observation
    UNION ALL SELECT 'fact_observation', count(*), count(*) FILTER (isnan(temp)),
           (SELECT to_json(c) FROM (SELECT count(COLUMNS(*)) FROM fact_observation) c)
    FROM fact_observation
    UNION ALL SELECT 'dim_date', count(*), 0,
           (SELECT to_json(c) FROM (SELECT count(COLUMNS(*)) FROM dim_date) c)
    FROM dim_date
    UNION ALL SELECT 'dim_city', count(*), 0,
           (SELECT to_json(c) FROM (SELECT count(COLUMNS(*)) FROM dim_city) c)
    FROM dim_city
    UNION ALL SELECT 'dim_country', count(*), 0,
           (SELECT to_json(c) FROM (SELECT count(COLUMNS(*)) FROM dim_country) c)
    FROM dim_country
    UNION ALL SELECT 'dim_conditions', count(*), 0,
           (SELECT to_json(c) FROM (SELECT count(COLUMNS(*)) FROM dim_conditions) c)
    FROM dim_conditions
)
SELECT table_name, column_name,
       column_name IN (json_keys(filled)[1], 'full_date', 'city_name', 'country_name',
                       'condition_name', 'city', 'date') AS is_required,
       row_count, row_count - (filled ->> column_name)::BIGINT AS null_count,
       if(column_name = 'temp', nan_temps, 0) AS nan_count
FROM (SELECT *, unnest(json_keys(filled)) AS column_name FROM counts)
