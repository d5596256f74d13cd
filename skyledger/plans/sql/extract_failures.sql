SELECT response_id, -1 AS day_index, city, status_code, reason, body
FROM ${responses}
WHERE reason IS NOT NULL
UNION ALL
SELECT response_id, day_index, city, status_code, 'bad_date', NULL
FROM ${listed_days}
WHERE date IS NULL
