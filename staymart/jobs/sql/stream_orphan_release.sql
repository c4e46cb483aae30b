WITH listed AS (SELECT listing_id, min(delivered_at) AS listed_at FROM listings_data GROUP BY ALL)
SELECT listing_id, count(listed_at) AS released_rows, count(*) - count(listed_at) AS held_rows,
    count(*) FILTER (delivered_at < listed_at) AS waited_rows, listed_at
FROM monthly_data LEFT JOIN listed USING (listing_id)
GROUP BY listing_id, listed_at
