SELECT listing_id, listing_name, city, country_id, listing_type, room_type,
    currency AS currency_code, guests AS guest_count, bedrooms AS bedroom_count,
    cancellation_policy, rating_overall, ttm_revenue, ttm_avg_rate
FROM listings_data LEFT JOIN $dim_country ON country = country_name
