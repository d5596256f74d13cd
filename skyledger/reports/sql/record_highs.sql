SELECT city_name, full_date, temp, max(temp) OVER earlier AS previous_temp,
       (min({'coolness': -temp, 'date': full_date}) OVER earlier).date AS previous_date
FROM ${measured_readings}
WINDOW earlier AS (
    PARTITION BY city_name ORDER BY full_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
)
QUALIFY temp > previous_temp
