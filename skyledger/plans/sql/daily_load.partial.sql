SELECT city AS city_name, date AS full_date, dayofweek(date)::INTEGER AS weekday,
       country AS country_name, conditions AS condition_name, temp
FROM ${loadable_reports}
QUALIFY 1 = row_number() OVER (
    PARTITION BY city, date ORDER BY fetched_at DESC, response_id DESC, day_index DESC
)
