WITH kept AS (
    SELECT * FROM $dated
    QUALIFY 1 = row_number() OVER (
        PARTITION BY listing_id, date
        ORDER BY delivered_at DESC, revenue DESC, reserved_days DESC, rate_avg DESC
    )
)
SELECT listing_id, k.date, count(*)::INT AS month_count, sum(p.revenue) AS ttm_revenue,
    sum(p.reserved_days)::BIGINT AS ttm_reserved_days, avg(p.rate_avg) AS ttm_avg_rate
FROM kept k JOIN kept p USING (listing_id)
WHERE date_diff('month', p.first_day, k.first_day) BETWEEN 0 AND 11
GROUP BY listing_id, k.date
