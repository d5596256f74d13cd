SELECT *, day_count / sum(day_count) OVER (PARTITION BY city_name, month_start) AS share
FROM (
    SELECT city_name, date_trunc('month', full_date)::DATE AS month_start, condition_name,
           count(*) AS day_count
    FROM ${readings}
    GROUP BY ALL
)
QUALIFY 1 = row_number() OVER (
    PARTITION BY city_name, month_start ORDER BY day_count DESC, condition_name
)
