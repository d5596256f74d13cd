SELECT DISTINCT city, DATE '2025-03-21' AS start_date, DATE '2025-03-25' AS end_date
FROM tracked_cities
