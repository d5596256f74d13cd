-- The readings with their temperature range, and with NaN as null in known_temp.
SELECT *,
       if(isnan(temp), NULL, temp) AS known_temp,
       CASE WHEN temp IS NULL OR isnan(temp) THEN 'Unknown'
            WHEN temp < 10 THEN '<10°C'
            WHEN temp < 20 THEN '10–20°C'
            WHEN temp < 30 THEN '20–30°C'
            ELSE '≥30°C' END AS temp_range
FROM ${readings}
