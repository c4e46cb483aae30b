SELECT listing_id, date, min(delivered_at) AS first_delivered_at FROM $dated GROUP BY ALL
