SELECT country_name, false AS is_new FROM dim_country
UNION
SELECT country, true FROM stage_observation
ANTI JOIN dim_country ON country = country_name
WHERE country IS NOT NULL
