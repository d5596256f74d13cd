SELECT country_name, month(full_date)::INTEGER AS month, count(*) AS reading_count
FROM ${measured_readings}
GROUP BY ALL
