SELECT listing_id, m.country AS country_name, year(first_day)::INT AS year,
    month(first_day)::INT AS month, l.city, listing_type, room_type, rating_overall,
    occupancy, reserved_days, rate_avg, mean_temp, precipitation
FROM $months m
JOIN listings_data l USING (listing_id)
LEFT JOIN $weather w ON w.country = m.country AND w.month = month(first_day)
WHERE m.country IS NOT NULL
