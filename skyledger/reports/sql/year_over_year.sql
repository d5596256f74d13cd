WITH months AS (
    SELECT city_name, month_start, avg(temp) AS avg_temp FROM ${measured_readings} GROUP BY ALL
)
SELECT this.*, earlier.avg_temp AS prior_avg_temp, this.avg_temp - earlier.avg_temp AS temp_change
FROM months this
LEFT JOIN months earlier
       ON earlier.city_name = this.city_name
      AND earlier.month_start = this.month_start - INTERVAL 1 YEAR
