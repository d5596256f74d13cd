WITH runs AS (
    SELECT run_date, days,
           CASE WHEN unreadable OR dated < days THEN 'failed'
                WHEN days IS NULL THEN 'empty' ELSE 'replaced' END AS outcome
    FROM (
        SELECT run_date, bool_or(reason <> 'http_error') AS unreadable FROM ${responses} GROUP BY 1
    ) LEFT JOIN (
        SELECT run_date, count(*) AS days, count(date) AS dated FROM ${listed_days} GROUP BY 1
    ) USING (run_date)
)
SELECT run.run_date, run.outcome,
       coalesce(good.days, (SELECT count(*) FROM stage_observation)) AS staged_rows,
       good.run_date AS staged_run
FROM runs run
ASOF LEFT JOIN (FROM runs WHERE outcome = 'replaced') good ON run.run_date >= good.run_date
