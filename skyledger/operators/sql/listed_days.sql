-- Every element of the days of a usable response, with its date if it has a valid one.
SELECT *,
       if(regexp_full_match(element ->> '$.datetime', '[0-9]{4}-[0-9]{2}-[0-9]{2}'),
          try_cast(element ->> '$.datetime' AS DATE), NULL) AS date
FROM (
    SELECT response_id, city, run_date, fetched_at, status_code,
           unnest(days) AS element, (generate_subscripts(days, 1) - 1)::INTEGER AS day_index
    FROM ${responses}
    WHERE reason IS NULL
)
