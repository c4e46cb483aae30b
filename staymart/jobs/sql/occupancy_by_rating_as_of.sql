WITH ratings AS (
    SELECT listing_id, delivered_at, max(rating_overall) AS rating_overall
    FROM listings_data
    GROUP BY ALL
)
SELECT if(r.listing_id IS NULL, 'Unlisted', $rating_band) AS rating_group, year,
    count(*) AS row_count, count(DISTINCT m.listing_id) AS listing_count,
    avg(occupancy) AS avg_occupancy
FROM $dated m
ASOF LEFT JOIN ratings r ON r.listing_id = m.listing_id AND m.delivered_at >= r.delivered_at
GROUP BY ALL
