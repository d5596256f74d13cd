WITH marked AS (
    SELECT *, (temp, conditions) IS DISTINCT FROM lag((temp, conditions))
                  OVER (PARTITION BY city, date ORDER BY id) AS is_change
    FROM stage_observation
    WHERE temp IS NOT NULL AND conditions IS NOT NULL
), numbered AS (
    SELECT *, (sum(is_change::INTEGER) OVER (PARTITION BY city, date ORDER BY id))::INTEGER
                  AS version_no
    FROM marked
)
SELECT city, date, version_no, temp, conditions, min(id) AS from_id,
       lead(min(id)) OVER (PARTITION BY city, date ORDER BY version_no) AS next_id,
       count(*) AS row_count
FROM numbered
GROUP BY city, date, version_no, temp, conditions
