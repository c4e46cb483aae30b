SELECT *
FROM (
    SELECT 'listings' AS source, country FROM listings_data
    UNION ALL SELECT 'monthly', country FROM monthly_data
    UNION ALL SELECT 'tourism', country FROM tourism_data
    UNION ALL SELECT 'weather', country FROM weather_data
)
WHERE country IS NOT NULL
