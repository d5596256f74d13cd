-- The staged rows with a temperature, conditions and a date of the full calendar.
SELECT *
FROM stage_observation
WHERE temp IS NOT NULL AND conditions IS NOT NULL AND date BETWEEN '2000-01-01' AND '2099-01-01'
