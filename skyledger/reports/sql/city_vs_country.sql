SELECT city_name, country_name, count(*) AS day_count, avg(temp - peer_mean) AS avg_difference,
       if(count(*) >= 3 AND least(stddev_samp(temp), stddev_samp(peer_mean)) >= 1e-6,
          corr(temp, peer_mean), NULL) AS correlation
FROM (
    SELECT *, avg(temp) OVER (
                  PARTITION BY country_name, full_date
                  ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW
              ) AS peer_mean
    FROM ${measured_readings}
)
WHERE peer_mean IS NOT NULL
GROUP BY city_name, country_name
