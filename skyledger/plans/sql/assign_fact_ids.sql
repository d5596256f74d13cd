SELECT date, city, row_number() OVER (ORDER BY date, city) AS temperature_id
FROM (SELECT DISTINCT date, city FROM ${complete_rows})
