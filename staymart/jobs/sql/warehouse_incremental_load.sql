WITH uses(dimension, member, source, is_late) AS (
    SELECT 'country', country, 'listing', delivered_at >= '2024-01-01' FROM listings_data
    UNION ALL SELECT 'country', country, 'monthly', delivered_at >= '2024-01-01' FROM monthly_data
    UNION ALL SELECT 'date', date, 'monthly', delivered_at >= '2024-01-01' FROM monthly_data
    UNION ALL SELECT 'country', country, 'tourism', year >= 2024 FROM $tourism
    UNION ALL SELECT 'country', country, 'weather', false FROM $weather
),
members AS (
    SELECT dimension, member, if(bool_and(is_late), 2, 1) AS load_no,
        count(*) FILTER (source = 'listing') AS listing_rows,
        count(*) FILTER (source = 'monthly') AS monthly_rows,
        count(*) FILTER (source = 'tourism') AS tourism_rows,
        count(*) FILTER (source = 'weather') AS weather_rows
    FROM uses
    WHERE dimension = 'date' OR member IS NOT NULL
    GROUP BY dimension, member
)
SELECT dimension,
    row_number() OVER (PARTITION BY dimension ORDER BY load_no, member NULLS LAST)::INT AS member_id,
    * EXCLUDE dimension
FROM members
