WITH steps AS (
    SELECT listing_id, first_day,
        lag(first_day) OVER (PARTITION BY listing_id ORDER BY first_day) AS earlier
    FROM $dated
)
SELECT listing_id, strftime(earlier + INTERVAL 1 MONTH, '%Y-%m') AS first_missing,
    strftime(first_day - INTERVAL 1 MONTH, '%Y-%m') AS last_missing,
    (date_diff('month', earlier, first_day) - 1)::INT AS month_count
FROM steps
WHERE month_count > 0
