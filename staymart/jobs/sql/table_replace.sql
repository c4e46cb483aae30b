SELECT * EXCLUDE delivered_at FROM listings_data
