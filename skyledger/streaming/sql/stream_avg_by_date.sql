SELECT date, count(*) AS city_count, avg(temp) AS avg_temp
FROM (
    SELECT date, temp FROM ${complete_rows}
    WHERE isfinite(temp)
    QUALIFY id = max(id) OVER (PARTITION BY city, date)
)
GROUP BY date
