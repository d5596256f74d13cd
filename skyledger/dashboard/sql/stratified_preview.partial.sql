SELECT country_name, unnest(generate_series(1, least(n, 200)))::INTEGER AS sample_no,
       n / least(n, 200) AS weight
FROM (SELECT country_name, count(*) AS n FROM ${measured_readings} GROUP BY country_name)
