SELECT *, count(*) OVER versions AS version_count
FROM stage_observation
WINDOW versions AS (PARTITION BY city, date)
QUALIFY id = max(id) OVER versions
