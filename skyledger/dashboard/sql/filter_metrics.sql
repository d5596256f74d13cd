SELECT filter_id, count(DISTINCT city_name) AS city_count, count(temperature_id) AS record_count,
       avg(known_temp) AS avg_temp,
       if(record_count = 0, '–', coalesce(printf('%.2f', avg_temp), 'nan')) AS avg_text
FROM dashboard_filters
LEFT JOIN ${ranged_readings}
       ON (conditions IS NULL OR list_contains(conditions, condition_name))
      AND (countries IS NULL OR list_contains(countries, country_name))
      AND (cities IS NULL OR list_contains(cities, city_name))
      AND (temp_ranges IS NULL OR list_contains(temp_ranges, temp_range))
GROUP BY filter_id
