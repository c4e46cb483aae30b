WITH names AS (
    SELECT listing_id, first(listing_name ORDER BY delivered_at DESC, listing_name) AS listing_name
    FROM listings_data
    GROUP BY listing_id
)
SELECT country, city, year,
    row_number() OVER (
        PARTITION BY country, city, year ORDER BY sum(m.reserved_days) DESC, listing_id
    )::INT AS listing_rank,
    listing_id, listing_name, sum(m.reserved_days)::BIGINT AS reserved_days
FROM $dated m JOIN names USING (listing_id)
WHERE country IS NOT NULL AND city IS NOT NULL AND m.reserved_days IS NOT NULL
GROUP BY country, city, year, listing_id, listing_name
QUALIFY listing_rank <= 10
