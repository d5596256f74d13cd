WITH objects AS (
    SELECT run_date, element, count(*) OVER (PARTITION BY run_date) AS all_objects
    FROM ${listed_days}
    WHERE json_type(element) = 'OBJECT'
), fields AS (
    SELECT run_date, all_objects, unnest(json_keys(element)) AS field_name,
           unnest(json_type(element, '$.*')) AS kind
    FROM objects
)
SELECT run_date, field_name,
       CASE WHEN kind = 'VARCHAR' THEN 'string'
            WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(kind) END AS json_type,
       count(*) AS day_count, count(*) / any_value(all_objects) AS share
FROM fields
GROUP BY ALL
