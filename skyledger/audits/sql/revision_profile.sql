WITH reports AS (
    SELECT city, date, (run_date - date)::INTEGER AS age_days, temp
    FROM ${observations}
    WHERE isfinite(temp)
    QUALIFY 1 = row_number() OVER (
        PARTITION BY city, date, run_date ORDER BY fetched_at DESC, response_id DESC, day_index DESC
    )
)
SELECT later.age_days, count(*) AS report_count,
       count(*) FILTER (later.temp <> earlier.temp) AS revised_count,
       avg(abs(later.temp - earlier.temp)) AS avg_change,
       max(abs(later.temp - earlier.temp)) AS max_change
FROM reports later
ASOF JOIN reports earlier
       ON earlier.city = later.city AND earlier.date = later.date
      AND later.age_days > earlier.age_days
GROUP BY later.age_days
