WITH readings AS ${readings}, pairs AS (
    SELECT today.country_name, yesterday.condition_name AS from_condition,
           today.condition_name AS to_condition, count(*) AS transition_count
    FROM readings today
    JOIN readings yesterday
      ON yesterday.city_name = today.city_name AND yesterday.full_date = today.full_date - 1
    GROUP BY ALL
)
SELECT *, transition_count / sum(transition_count) OVER (PARTITION BY country_name, from_condition)
              AS probability
FROM pairs
