SELECT condition_name, date_trunc('month', full_date)::DATE AS month_start, count(*) AS record_count
FROM ${readings}
GROUP BY GROUPING SETS ((condition_name, month_start), (condition_name))
