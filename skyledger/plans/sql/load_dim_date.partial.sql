SELECT * EXCLUDE (date_id), false AS is_new FROM dim_date
UNION ALL
SELECT d::DATE, year(d)::INTEGER, month(d)::INTEGER, day(d)::INTEGER, dayofweek(d)::INTEGER,
       dayofweek(d) IN (0, 6), true
FROM generate_series(DATE '2000-01-01', DATE '2099-01-01', INTERVAL 1 DAY) calendar(d)
WHERE d::DATE NOT IN (SELECT full_date FROM dim_date)
