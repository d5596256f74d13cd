WITH readings AS (
    SELECT temperature_id, city_name, year(full_date)::INTEGER AS year, condition_name,
           count(*) OVER (PARTITION BY city_name, year(full_date)) AS all_days
    FROM ${readings}
)
SELECT city_name, year, trim(part, ' ') AS phenomenon, count(DISTINCT temperature_id) AS day_count,
       count(DISTINCT temperature_id) / any_value(all_days) AS share
FROM (SELECT *, unnest(string_split(condition_name, ',')) AS part FROM readings)
WHERE phenomenon <> ''
GROUP BY ALL
