-- The readings with a finite temperature.
SELECT *, date_trunc('month', full_date)::DATE AS month_start
FROM ${readings}
WHERE isfinite(temp)
