SELECT listing_id, row_number() OVER (ORDER BY load_no, listing_id) AS listing_key, load_no
FROM (
    SELECT listing_id, if(min(delivered_at) < '2024-01-01', 1, 2) AS load_no
    FROM listings_data
    GROUP BY listing_id
)
