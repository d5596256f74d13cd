WITH readings AS ${measured_readings}
SELECT today.city_name, today.full_date, today.temp, yesterday.temp AS previous_temp
FROM readings today
JOIN readings yesterday
  ON yesterday.city_name = today.city_name AND yesterday.full_date = today.full_date - 1
WHERE today.full_date >= '2024-10-01'
