SELECT 'dim_country' AS table_name, 1 AS load_order, count(*) AS row_count,
    sum(country_id)::BIGINT AS country_id_sum, NULL::BIGINT AS date_id_sum
FROM $dim_country
UNION ALL SELECT 'dim_date', 2, count(*), NULL, sum(date_id)::BIGINT FROM $dim_date
UNION ALL SELECT 'dim_listing', 3, count(*), sum(country_id)::BIGINT, NULL FROM $dim_listing
UNION ALL SELECT 'fact_weather', 4, count(*), sum(country_id)::BIGINT, NULL FROM $fact_weather
UNION ALL SELECT 'fact_tourism', 5, count(*), sum(country_id)::BIGINT, NULL FROM $fact_tourism
UNION ALL SELECT 'fact_monthly', 6, count(*), sum(country_id)::BIGINT, sum(date_id)::BIGINT
FROM $fact_monthly
