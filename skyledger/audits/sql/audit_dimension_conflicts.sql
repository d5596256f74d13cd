WITH pairs (dimension, member, attribute) AS (
    SELECT 'city', city, country FROM stage_observation
    UNION ALL SELECT 'condition', conditions, description FROM stage_observation
)
SELECT *, row_count / sum(row_count) OVER rivals AS share
FROM (
    SELECT *, count(*) AS row_count FROM pairs
    WHERE member IS NOT NULL AND attribute IS NOT NULL
    GROUP BY ALL
)
WINDOW rivals AS (PARTITION BY dimension, member)
QUALIFY count(*) OVER rivals > 1
