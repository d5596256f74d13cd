SELECT id, city, date, temp, if(temp > highest, 'high', 'low') AS alert_type,
       if(temp > highest, highest, lowest) AS record_temp
FROM stage_observation
JOIN (
    SELECT city_name AS city, min(temp) AS lowest, max(temp) AS highest
    FROM ${measured_readings}
    GROUP BY city_name
) USING (city)
WHERE isfinite(temp) AND temp NOT BETWEEN lowest AND highest
