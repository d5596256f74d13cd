WITH dates AS (
    SELECT date_id AS row_id,
           if(date_id > min(date_id) OVER (PARTITION BY full_date), 'duplicate', 'admitted') AS outcome
    FROM dim_date
), countries AS (
    SELECT country_id AS row_id,
           if(country_id > min(country_id) OVER (PARTITION BY country_name), 'duplicate', 'admitted')
               AS outcome
    FROM dim_country
), conditions AS (
    SELECT condition_id AS row_id,
           if(condition_id > min(condition_id) OVER (PARTITION BY condition_name),
              'duplicate', 'admitted') AS outcome
    FROM dim_conditions
), cities AS (
    SELECT city_id AS row_id,
           coalesce(missing, if(city_id > min(city_id) OVER (PARTITION BY missing, city_name),
                                'duplicate', 'admitted')) AS outcome
    FROM (
        SELECT *, if(country_id IS NOT NULL AND outcome IS NULL, 'missing_country', NULL) AS missing
        FROM dim_city LEFT JOIN countries ON row_id = country_id AND outcome = 'admitted'
    )
), facts AS (
    SELECT temperature_id AS row_id,
           coalesce(missing, if(
               temperature_id > min(temperature_id) OVER (PARTITION BY missing, date_id, city_id),
               'duplicate', 'admitted')) AS outcome
    FROM (
        SELECT temperature_id, date_id, city_id,
               CASE WHEN d.outcome IS NULL THEN 'missing_date'
                    WHEN c.outcome IS NULL THEN 'missing_city'
                    WHEN condition_id IS NOT NULL AND k.outcome IS NULL THEN 'missing_condition'
               END AS missing
        FROM fact_observation
        LEFT JOIN dates d ON d.row_id = date_id AND d.outcome = 'admitted'
        LEFT JOIN cities c ON c.row_id = city_id AND c.outcome = 'admitted'
        LEFT JOIN conditions k ON k.row_id = condition_id AND k.outcome = 'admitted'
    )
)
SELECT 'dim_date' AS table_name, * FROM dates
UNION ALL SELECT 'dim_country', * FROM countries
UNION ALL SELECT 'dim_city', * FROM cities
UNION ALL SELECT 'dim_conditions', * FROM conditions
UNION ALL SELECT 'fact_observation', * FROM facts
