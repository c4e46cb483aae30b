WITH filled AS (
    SELECT 'dim_country' AS table_name, count(*) AS row_count,
        MAP {'country_name': count(country_name)} AS counts
    FROM $dim_country
    UNION ALL SELECT 'dim_date', count(*),
        MAP {'date_actual': count(date_actual), 'year': count(year), 'month': count(month)}
    FROM $dim_date
    UNION ALL SELECT 'dim_listing', count(*),
        MAP {'city': count(city), 'country_id': count(country_id),
            'listing_type': count(listing_type), 'room_type': count(room_type)}
    FROM $dim_listing
    UNION ALL SELECT 'fact_weather', count(*),
        MAP {'country_id': count(country_id), 'month': count(month)}
    FROM $fact_weather
    UNION ALL SELECT 'fact_tourism', count(*),
        MAP {'country_id': count(country_id), 'year': count(year)}
    FROM $fact_tourism
    UNION ALL SELECT 'fact_monthly', count(*),
        MAP {'listing_id': count(listing_id), 'date_id': count(date_id),
            'country_id': count(country_id)}
    FROM $fact_monthly
)
SELECT table_name, unnest(map_keys(counts)) AS column_name, row_count,
    row_count - unnest(map_values(counts)) AS null_count
FROM filled
