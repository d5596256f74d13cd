SELECT city_name, false AS is_new FROM dim_city
UNION
SELECT city, true FROM stage_observation
SEMI JOIN dim_country ON country = country_name
ANTI JOIN dim_city ON city = city_name
