SELECT date_id, city_id, if(temperature_id IS NULL, 'insert', 'update') AS change_type,
       id AS stage_id, temperature_id, fact.temp AS old_temp, winner.temp AS new_temp,
       fact.condition_id AS old_condition_id, winner.condition_id AS new_condition_id
FROM ${winning_rows} winner
LEFT JOIN fact_observation fact USING (date_id, city_id)
WHERE old_temp IS DISTINCT FROM new_temp OR old_condition_id IS DISTINCT FROM new_condition_id
