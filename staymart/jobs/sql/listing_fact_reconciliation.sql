WITH listed AS (SELECT listing_id, count(*) AS n FROM listings_data GROUP BY ALL),
reported AS (
    SELECT listing_id, count(*) AS n,
        count(*) FILTER (country IS NOT NULL AND NOT EXISTS (
            FROM listings_data l WHERE l.listing_id = m.listing_id AND l.country = m.country
        )) AS elsewhere
    FROM monthly_data m
    GROUP BY listing_id
)
SELECT listing_id,
    CASE WHEN l.n IS NULL THEN 'orphan' WHEN r.n IS NULL THEN 'no_facts'
        WHEN l.n > 1 THEN 'multiplied' ELSE 'matched' END AS status,
    coalesce(l.n, 0) AS listing_rows, coalesce(r.n, 0) AS monthly_rows,
    coalesce(l.n * r.n, 0) AS paired_rows, if(l.n * r.n > 0, elsewhere, 0) AS other_country_rows
FROM listed l FULL JOIN reported r USING (listing_id)
