SELECT city, count(*) AS approx_rows, (SELECT count(*) FROM stage_observation) AS total_rows
FROM stage_observation
GROUP BY city
HAVING 1000 * count(*) >= (SELECT count(*) FROM stage_observation)
