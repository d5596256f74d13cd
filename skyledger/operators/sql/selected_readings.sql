-- The readings that pass the example selection.
SELECT *
FROM ${ranged_readings}
WHERE city_name IN ('Quorvenna', 'Drumvaskel', 'São Brizhalo', 'Istrel d''Orvane')
  AND country_name IN ('Varendor', 'Quelvania')
  AND condition_name IN ('Bright', 'Fair', 'Grey sky', 'Drizzle, Grey sky')
  AND temp_range IN ('Unknown', '10–20°C', '20–30°C')
