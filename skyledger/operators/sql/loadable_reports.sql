-- The observations that can become facts.
SELECT *
FROM ${observations}
WHERE temp IS NOT NULL AND conditions IS NOT NULL AND date BETWEEN '2000-01-01' AND '2099-01-01'
