WITH currencies AS (
    SELECT listing_id, first(currency ORDER BY delivered_at DESC, currency) AS currency
    FROM listings_data
    WHERE currency IS NOT NULL
    GROUP BY listing_id
)
SELECT currency, date, count(*) AS row_count, median(native_revenue / revenue) AS median_rate
FROM $dated m JOIN currencies USING (listing_id)
WHERE native_revenue > 0 AND revenue > 0
GROUP BY currency, date
