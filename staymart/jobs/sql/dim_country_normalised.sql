SELECT country AS spelling, lower(trim(country, ' ')) AS country_name,
    dense_rank() OVER (ORDER BY lower(trim(country, ' ')))::INT AS country_id,
    count(*) FILTER (source = 'listings') AS listing_rows,
    count(*) FILTER (source = 'monthly') AS monthly_rows,
    count(*) FILTER (source = 'tourism') AS tourism_rows,
    count(*) FILTER (source = 'weather') AS weather_rows
FROM $country_rows
GROUP BY country
