SELECT (3 - bit_count(grouping(country_name, year, month)))::INTEGER AS depth,
       country_name, year, month, count(*) AS reading_count,
       count(DISTINCT city_name) AS city_count, avg(temp) AS avg_temp
FROM (
    SELECT * REPLACE (year(full_date)::INTEGER AS year, month(full_date)::INTEGER AS month)
    FROM ${measured_readings}
)
GROUP BY ROLLUP (country_name, year, month)
HAVING count(*) > 0
