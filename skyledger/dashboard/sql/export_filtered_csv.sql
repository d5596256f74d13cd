SELECT temperature_id, known_temp AS temp, full_date, city_name, country_name, condition_name,
       temp_range
FROM ${ranged_readings}
WHERE condition_name IN ('Bright', 'Fair', 'Showers, Patchy cloud')
  AND country_name IN ('Varendor', 'Osmarrea', 'Quelvania', 'Ulmarro, Free State of')
  AND temp_range IN ('Unknown', '20–30°C', '≥30°C')
