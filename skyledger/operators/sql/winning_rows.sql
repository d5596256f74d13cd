-- The last loadable row of each date and city.
SELECT *
FROM ${loadable_rows}
QUALIFY id = max(id) OVER (PARTITION BY date, city)
