WITH deviations AS (
    SELECT city_name, full_date,
           temp - median(temp) OVER (PARTITION BY country_name, full_date) AS deviation
    FROM ${measured_readings}
), splits AS (
    SELECT city_name, full_date AS shift_date,
           count(*) OVER earlier AS n1, count(*) OVER later AS n2,
           avg(deviation) OVER later - avg(deviation) OVER earlier AS temp_shift
    FROM deviations
    WINDOW city AS (PARTITION BY city_name ORDER BY full_date),
           earlier AS (city ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
           later AS (city ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
)
SELECT city_name, shift_date, temp_shift, temp_shift ** 2 * n1 * n2 / (n1 + n2) AS score
FROM splits
WHERE n1 >= 60 AND n2 >= 60
QUALIFY 1 = row_number() OVER (PARTITION BY city_name ORDER BY round(score, 6) DESC, shift_date)
