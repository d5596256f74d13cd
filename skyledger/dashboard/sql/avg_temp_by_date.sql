SELECT full_date, avg(known_temp) AS avg_temp
FROM ${ranged_readings}
GROUP BY full_date
ORDER BY full_date
