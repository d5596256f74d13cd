WITH readings AS ${measured_readings}
SELECT today.city_name,
       (row_number() OVER (
           PARTITION BY today.city_name
           ORDER BY round(abs(today.temp - yesterday.temp), 6) DESC, today.full_date
       ))::INTEGER AS swing_rank,
       today.full_date, yesterday.temp AS previous_temp, today.temp,
       today.temp - yesterday.temp AS temp_change
FROM readings today
JOIN readings yesterday
  ON yesterday.city_name = today.city_name AND yesterday.full_date = today.full_date - 1
QUALIFY swing_rank <= 3
