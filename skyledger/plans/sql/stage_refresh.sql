WITH batch AS (
    SELECT (SELECT coalesce(max(id), 0) FROM stage_observation)
               + row_number() OVER (ORDER BY fetched_at, response_id, day_index) AS id,
           city, country, date, temp, conditions, description,
           TIMESTAMP '2025-03-25' AS insert_time
    FROM ${observations}
)
SELECT * FROM batch
UNION ALL
SELECT * FROM stage_observation WHERE NOT EXISTS (FROM batch)
