WITH keyed AS (
    SELECT 'listings_data' AS table_name, listing_id::TEXT AS key_1, NULL AS key_2,
        dense_rank() OVER (ORDER BY t) AS variant
    FROM (SELECT * EXCLUDE delivered_at FROM listings_data) t
    UNION ALL SELECT 'monthly_data', listing_id::TEXT, date, dense_rank() OVER (ORDER BY t)
    FROM (SELECT * EXCLUDE delivered_at FROM monthly_data) t
    UNION ALL SELECT 'tourism_data', country, year::TEXT, dense_rank() OVER (ORDER BY t)
    FROM (SELECT * EXCLUDE row_no FROM tourism_data) t
    UNION ALL SELECT 'weather_data', country, month, dense_rank() OVER (ORDER BY t)
    FROM (SELECT * EXCLUDE row_no FROM weather_data) t
)
SELECT table_name, key_1, key_2, count(*) AS row_count, count(DISTINCT variant) AS variant_count
FROM keyed
GROUP BY ALL
HAVING count(*) > 1
