WITH batches AS (
    SELECT 'as_staged' AS attempt, * FROM stage_observation
    UNION ALL
    SELECT 'compacted', * FROM stage_observation QUALIFY id = max(id) OVER (PARTITION BY city, date)
), loadable AS (
    SELECT attempt, count(*) AS copies, any_value(temp) AS temp
    FROM batches SEMI JOIN (FROM batches WHERE country IS NOT NULL) USING (attempt, city)
    WHERE temp IS NOT NULL AND conditions IS NOT NULL AND date BETWEEN '2000-01-01' AND '2099-01-01'
    GROUP BY attempt, city, date
), rebuilt AS (
    SELECT attempt, count(*) FILTER (copies > 1) AS conflict_count, count(copies) AS facts,
           avg(temp) FILTER (isfinite(temp)) AS mean
    FROM (VALUES ('as_staged'), ('compacted')) attempts (attempt) LEFT JOIN loadable USING (attempt)
    GROUP BY attempt
)
SELECT attempt, 'loaded' AS outcome, conflict_count,
       (SELECT count(DISTINCT city) FROM batches
        WHERE batches.attempt = rebuilt.attempt AND country IS NOT NULL) AS city_rows,
       facts AS fact_rows, mean AS avg_temp
FROM rebuilt
WHERE conflict_count = 0
UNION ALL
SELECT attempt, 'refused', conflict_count, (SELECT count(*) FROM dim_city),
       (SELECT count(*) FROM fact_observation),
       (SELECT avg(temp) FROM fact_observation WHERE isfinite(temp))
FROM rebuilt
WHERE conflict_count > 0
