SELECT date - DATE '2000-01-01' + 1 AS date_id, date AS full_date, city AS city_name,
       conditions AS condition_name, temp
FROM ${complete_rows}
WHERE city IN (SELECT city FROM stage_observation WHERE country IS NOT NULL)
QUALIFY id = max(id) OVER (PARTITION BY city, date)
