SELECT city, id, date, temp, conditions
FROM stage_observation
WHERE isfinite(temp) AND date <= insert_time::DATE
QUALIFY row_number() OVER (PARTITION BY city ORDER BY date DESC, id DESC) = 1
