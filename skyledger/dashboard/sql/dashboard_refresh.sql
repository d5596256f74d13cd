WITH readings AS ${ranged_readings}
SELECT 'by_city' AS panel, city_name AS label, avg(known_temp) AS figure FROM readings GROUP BY 2
UNION ALL SELECT 'by_date', full_date::VARCHAR, avg(known_temp) FROM readings GROUP BY 2
UNION ALL SELECT 'metrics', 'cities', count(DISTINCT city_name) FROM readings
UNION ALL SELECT 'metrics', 'records', count(*) FROM readings
UNION ALL SELECT 'metrics', 'avg_temp', avg(known_temp) FROM readings
