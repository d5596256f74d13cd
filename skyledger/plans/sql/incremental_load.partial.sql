WITH winners AS (
    SELECT city AS city_name, date AS full_date, conditions, temp
    FROM stage_observation
    WHERE temp IS NOT NULL AND conditions IS NOT NULL
      AND (date BETWEEN '2000-01-01' AND '2099-01-01' OR date IN (SELECT full_date FROM dim_date))
      AND city IN (
          SELECT city_name FROM dim_city
          UNION SELECT city FROM stage_observation WHERE country IS NOT NULL
      )
    QUALIFY id = max(id) OVER (PARTITION BY city, date)
), facts AS (
    SELECT temperature_id, city_name, full_date, condition_name, temp
    FROM fact_observation
    JOIN dim_date USING (date_id)
    JOIN dim_city USING (city_id)
    LEFT JOIN dim_conditions USING (condition_id)
)
SELECT city_name, full_date, coalesce(conditions, condition_name) AS condition_name,
       coalesce(winners.temp, facts.temp) AS temp,
       CASE WHEN conditions IS NULL THEN 'kept' WHEN temperature_id IS NULL THEN 'inserted'
            ELSE 'updated' END AS merge_action
FROM facts FULL JOIN winners USING (city_name, full_date)
