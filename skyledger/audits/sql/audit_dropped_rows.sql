WITH flagged AS (
    SELECT id, city, date,
           CASE WHEN temp IS NULL THEN 'null_temp'
                WHEN conditions IS NULL THEN 'null_conditions'
                WHEN date NOT BETWEEN '2000-01-01' AND '2099-01-01' THEN 'date_out_of_range'
                WHEN count(country) OVER (PARTITION BY city) = 0 THEN 'unknown_city' END AS defect
    FROM stage_observation
)
SELECT id, city, date, coalesce(defect, 'superseded') AS reason
FROM flagged
QUALIFY defect IS NOT NULL OR id < max(id) OVER (PARTITION BY city, date, defect)
