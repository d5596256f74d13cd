SELECT condition_name, false AS is_new FROM dim_conditions
UNION
SELECT conditions, true FROM stage_observation
ANTI JOIN dim_conditions ON conditions = condition_name
WHERE conditions IS NOT NULL
