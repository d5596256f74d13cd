-- The facts after all of staging is merged; a new fact has no stored_id.
SELECT date_id, city_id, temperature_id AS stored_id, id AS stage_id,
       coalesce(winner.condition_id, fact.condition_id) AS condition_id,
       coalesce(winner.temp, fact.temp) AS temp,
       insert_time,
       CASE WHEN id IS NULL THEN 'kept' WHEN temperature_id IS NULL THEN 'inserted'
            ELSE 'updated' END AS merge_action
FROM fact_observation fact
FULL JOIN ${winning_rows} winner USING (date_id, city_id)
