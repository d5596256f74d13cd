WITH readings AS (SELECT city_name, full_date, temp FROM ${measured_readings}), days AS (
    SELECT city_name,
           unnest(generate_series(min(full_date), max(full_date), INTERVAL 1 DAY))::DATE AS date
    FROM readings
    GROUP BY city_name
)
SELECT days.city_name, date AS full_date,
       if(a.full_date = date, a.temp,
          a.temp + (b.temp - a.temp) * (date - a.full_date) / (b.full_date - a.full_date)) AS temp,
       a.full_date <> date AS is_filled
FROM days
ASOF JOIN readings a ON a.city_name = days.city_name AND date >= a.full_date
ASOF JOIN readings b ON b.city_name = days.city_name AND date <= b.full_date
