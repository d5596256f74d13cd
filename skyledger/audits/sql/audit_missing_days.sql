WITH expected AS (
    SELECT DISTINCT city, DATE '2025-02-28' - unnest([0, 1, 2, 3, 4]) AS date FROM tracked_cities
)
SELECT city, date, if(count(id) = 0, 'absent', 'incomplete') AS gap_type
FROM expected LEFT JOIN stage_observation USING (city, date)
GROUP BY city, date
HAVING NOT bool_or(temp IS NOT NULL AND conditions IS NOT NULL)
