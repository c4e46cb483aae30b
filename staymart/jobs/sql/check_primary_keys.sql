WITH keys AS (
    SELECT 'dim_country' AS table_name, 'country_id' AS key_columns, list(n) AS sizes
    FROM (SELECT count(*) AS n FROM $dim_country GROUP BY country_id)
    UNION ALL SELECT 'dim_country', 'country_name', list(n)
    FROM (SELECT count(*) AS n FROM $dim_country GROUP BY country_name)
    UNION ALL SELECT 'dim_date', 'date_id', list(n)
    FROM (SELECT count(*) AS n FROM $dim_date GROUP BY date_id)
    UNION ALL SELECT 'dim_listing', 'listing_id', list(n)
    FROM (SELECT count(*) AS n FROM $dim_listing GROUP BY listing_id)
    UNION ALL SELECT 'fact_weather', 'country_id,month', list(n)
    FROM (SELECT count(*) AS n FROM $fact_weather GROUP BY country_id, month)
    UNION ALL SELECT 'fact_tourism', 'country_id,year', list(n)
    FROM (SELECT count(*) AS n FROM $fact_tourism GROUP BY country_id, year)
    UNION ALL SELECT 'fact_monthly', 'listing_id,date_id', list(n)
    FROM (SELECT count(*) AS n FROM $fact_monthly GROUP BY listing_id, date_id)
)
SELECT table_name, key_columns, coalesce(list_sum(sizes), 0)::BIGINT AS row_count,
    coalesce(len([n FOR n IN sizes IF n > 1]), 0) AS repeated_keys,
    coalesce(list_sum(sizes) - len(sizes), 0)::BIGINT AS surplus_rows
FROM keys
