-- The listed days with a valid date, and those of their values that have the right JSON type.
SELECT response_id, day_index, city, run_date, fetched_at, 'Brazil' AS country, date,
       if(json_type(element, '$.temp') IN ('BIGINT', 'UBIGINT', 'DOUBLE'),
          try_cast(element ->> '$.temp' AS DOUBLE), NULL) AS temp,
       if(json_type(element, '$.conditions') = 'VARCHAR',
          element ->> '$.conditions', NULL) AS conditions,
       CASE WHEN NOT json_exists(element, '$.description') THEN conditions
            WHEN json_type(element, '$.description') = 'VARCHAR' THEN element ->> '$.description'
            END AS description
FROM ${listed_days}
WHERE date IS NOT NULL
