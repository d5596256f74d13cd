WITH stored AS (
    SELECT city_name, full_date, temperature_id, temp AS old_temp, condition_name
    FROM fact_observation
    JOIN dim_date USING (date_id)
    JOIN dim_city USING (city_id)
    LEFT JOIN dim_conditions USING (condition_id)
    QUALIFY temperature_id = max(temperature_id) OVER (PARTITION BY city_name, full_date)
), reloaded AS (
    SELECT city AS city_name, date AS full_date, id, temp, conditions
    FROM ${complete_rows}
    WHERE city IN (SELECT city FROM stage_observation WHERE country IS NOT NULL)
    QUALIFY id = max(id) OVER (PARTITION BY city, date)
), days AS (
    SELECT city_name, full_date,
           CASE WHEN id IS NULL THEN 'lost'
                WHEN temperature_id IS NULL THEN 'added'
                WHEN temp = old_temp AND conditions = condition_name THEN 'same'
                ELSE 'changed' END AS fate
    FROM stored FULL JOIN reloaded USING (city_name, full_date)
)
SELECT city_name,
       count(*) FILTER (fate = 'lost') AS lost_count,
       count(*) FILTER (fate = 'added') AS added_count,
       count(*) FILTER (fate = 'same') AS same_count,
       count(*) FILTER (fate = 'changed') AS changed_count,
       min(full_date) FILTER (fate = 'lost') AS first_lost,
       max(full_date) FILTER (fate = 'lost') AS last_lost
FROM days
GROUP BY city_name
