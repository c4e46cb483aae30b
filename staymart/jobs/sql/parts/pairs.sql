SELECT listing_id, m.country, m.occupancy, l.listing_type, l.room_type, $rating_band AS band,
    greatest(m.delivered_at, l.delivered_at) AS paired_at
FROM monthly_data m JOIN listings_data l USING (listing_id)
WHERE m.country IS NOT NULL
