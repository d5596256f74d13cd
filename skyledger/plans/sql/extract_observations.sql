SELECT response_id, day_index, city, country, date, temp, conditions, description
FROM ${observations}
