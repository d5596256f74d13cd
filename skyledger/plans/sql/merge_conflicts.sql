SELECT city, date, count(*) AS row_count, count(DISTINCT (temp, condition_id)) AS variant_count,
       min(id) AS first_id, max(id) AS last_id
FROM ${loadable_rows}
GROUP BY city, date
HAVING count(*) > 1
