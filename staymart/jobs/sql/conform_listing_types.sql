WITH casts AS (
    SELECT l AS given, l.listing_id,
        if(length(l.listing_name) <= 255, l.listing_name, NULL) AS listing_name,
        if(length(l.city) <= 100, l.city, NULL) AS city,
        if(length(l.listing_type) <= 50, l.listing_type, NULL) AS listing_type,
        if(length(l.room_type) <= 50, l.room_type, NULL) AS room_type,
        if(length(l.currency) <= 5, l.currency, NULL) AS currency_code,
        if(length(l.cancellation_policy) <= 100, l.cancellation_policy, NULL)
            AS cancellation_policy,
        try_cast(l.rating_overall::TEXT AS DECIMAL(5, 2)) AS rating_overall,
        try_cast(l.ttm_revenue::TEXT AS DECIMAL(15, 2)) AS ttm_revenue,
        try_cast(l.ttm_avg_rate::TEXT AS DECIMAL(15, 2)) AS ttm_avg_rate
    FROM listings_data l
)
SELECT * EXCLUDE given, concat_ws(',',
    if(listing_name IS NULL AND given.listing_name IS NOT NULL, 'listing_name', NULL),
    if(city IS NULL AND given.city IS NOT NULL, 'city', NULL),
    if(listing_type IS NULL AND given.listing_type IS NOT NULL, 'listing_type', NULL),
    if(room_type IS NULL AND given.room_type IS NOT NULL, 'room_type', NULL),
    if(currency_code IS NULL AND given.currency IS NOT NULL, 'currency_code', NULL),
    if(cancellation_policy IS NULL AND given.cancellation_policy IS NOT NULL,
        'cancellation_policy', NULL),
    if(rating_overall IS NULL AND given.rating_overall IS NOT NULL, 'rating_overall', NULL),
    if(ttm_revenue IS NULL AND given.ttm_revenue IS NOT NULL, 'ttm_revenue', NULL),
    if(ttm_avg_rate IS NULL AND given.ttm_avg_rate IS NOT NULL, 'ttm_avg_rate', NULL)
) AS violations
FROM casts
