WITH countries AS (SELECT country_id FROM $dim_country),
dates AS (SELECT date_id FROM $dim_date),
listings AS (SELECT listing_id FROM listings_data),
checks AS (
    SELECT 'dim_listing' AS table_name, 'country_id' AS column_name, 'dim_country' AS parent_table,
        count(country_id) AS checked_rows,
        list(country_id) FILTER (country_id NOT IN (FROM countries)) AS orphans
    FROM $dim_listing
    UNION ALL SELECT 'fact_weather', 'country_id', 'dim_country', count(country_id),
        list(country_id) FILTER (country_id NOT IN (FROM countries))
    FROM $fact_weather
    UNION ALL SELECT 'fact_tourism', 'country_id', 'dim_country', count(country_id),
        list(country_id) FILTER (country_id NOT IN (FROM countries))
    FROM $fact_tourism
    UNION ALL SELECT 'fact_monthly', 'country_id', 'dim_country', count(country_id),
        list(country_id) FILTER (country_id NOT IN (FROM countries))
    FROM $fact_monthly
    UNION ALL SELECT 'fact_monthly', 'date_id', 'dim_date', count(date_id),
        list(date_id) FILTER (date_id NOT IN (FROM dates))
    FROM $fact_monthly
    UNION ALL SELECT 'fact_monthly', 'listing_id', 'dim_listing', count(listing_id),
        list(listing_id) FILTER (listing_id NOT IN (FROM listings))
    FROM $fact_monthly
)
SELECT * EXCLUDE orphans, coalesce(list_count(orphans), 0) AS orphan_rows,
    coalesce(list_unique(orphans), 0)::BIGINT AS orphan_keys
FROM checks
