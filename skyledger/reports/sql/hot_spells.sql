SELECT city_name, min(full_date) AS start_date, max(full_date) AS end_date,
       count(*)::INTEGER AS day_count, max(temp) AS peak_temp,
       first(full_date ORDER BY temp DESC, full_date) AS peak_date
FROM (
    SELECT *, full_date - (row_number() OVER (PARTITION BY city_name ORDER BY full_date))::INTEGER
                  AS spell
    FROM ${measured_readings}
    WHERE temp >= 30
)
GROUP BY city_name, spell
HAVING count(*) >= 3
