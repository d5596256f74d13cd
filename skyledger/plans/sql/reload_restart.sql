WITH cities AS (SELECT DISTINCT city FROM stage_observation WHERE country IS NOT NULL)
SELECT 'stopped' AS phase, 'dim_date' AS table_name, count(*) AS row_count FROM dim_date
UNION ALL SELECT 'stopped', 'dim_country', count(*) FROM dim_country
UNION ALL SELECT 'stopped', 'dim_city', count(*) FROM dim_city
UNION ALL SELECT 'stopped', 'dim_conditions', count(*) FROM dim_conditions
UNION ALL SELECT 'stopped', 'fact_observation', count(*) FROM fact_observation
UNION ALL SELECT 'restarted', 'dim_date', DATE '2099-01-01' - DATE '2000-01-01' + 1
UNION ALL SELECT 'restarted', 'dim_country', count(DISTINCT country) FROM stage_observation
UNION ALL SELECT 'restarted', 'dim_city', count(*) FROM cities
UNION ALL SELECT 'restarted', 'dim_conditions', count(DISTINCT conditions) FROM stage_observation
UNION ALL SELECT 'restarted', 'fact_observation', count(DISTINCT (city, date))
          FROM ${complete_rows} JOIN cities USING (city)
