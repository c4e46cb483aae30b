SELECT row_number() OVER (ORDER BY country)::INT AS country_id, country AS country_name
FROM $country_rows
GROUP BY country
