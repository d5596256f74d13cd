WITH stored AS (
    SELECT trim(regexp_replace(lower(strip_accents(city_name)), ' +', ' ', 'g'), ' ') AS folded_name,
           list(DISTINCT city_name) AS names
    FROM dim_city
    GROUP BY folded_name
), chosen AS (
    SELECT city AS staged_name,
           CASE WHEN names IS NULL THEN main_spelling WHEN len(names) = 1 THEN names[1] ELSE city END
               AS spelling
    FROM ${spellings} LEFT JOIN stored USING (folded_name)
)
SELECT id, spelling AS city, country, date, temp, conditions, description, insert_time,
       nullif(staged_name, spelling) AS staged_as
FROM stage_observation JOIN chosen ON staged_name = stage_observation.city
