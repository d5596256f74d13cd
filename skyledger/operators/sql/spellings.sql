-- Each staged city name, folded, with the commonest of the spellings that fold alike.
SELECT *, first_value(city) OVER (PARTITION BY folded_name ORDER BY row_count DESC, city)
              AS main_spelling
FROM (
    SELECT city,
           trim(regexp_replace(lower(strip_accents(city)), ' +', ' ', 'g'), ' ') AS folded_name,
           count(*) AS row_count
    FROM stage_observation
    GROUP BY city
)
