WITH deliveries AS (
    SELECT *,
        [reserved_days, revenue, vacant_days, length_of_stay_avg, occupancy, rate_avg, native_revenue]
            AS figures,
        coalesce(reserved_days, 0)::BIGINT AS days,
        coalesce(revenue, 0)::TEXT::DECIMAL(24, 2) AS amount
    FROM $dated
    QUALIFY row_number() OVER (
        PARTITION BY listing_id, date, delivered_at
        ORDER BY reserved_days DESC, revenue DESC, vacant_days DESC, length_of_stay_avg DESC,
            occupancy DESC, rate_avg DESC, native_revenue DESC
    ) = 1
),
ranked AS (
    SELECT *, row_number() OVER (listing_month ORDER BY delivered_at) AS from_first,
        row_number() OVER (listing_month ORDER BY delivered_at DESC) AS from_latest
    FROM deliveries
    WINDOW listing_month AS (PARTITION BY listing_id, date)
)
SELECT date, count(*) AS listing_count,
    count(*) FILTER (l.delivered_at > f.delivered_at) AS redelivered_count,
    count(*) FILTER (l.figures IS DISTINCT FROM f.figures) AS restated_count,
    sum(l.days - f.days)::BIGINT AS days_change,
    sum(l.amount - f.amount) AS revenue_change
FROM ranked f JOIN ranked l USING (listing_id, date)
WHERE f.from_first = 1 AND l.from_latest = 1
GROUP BY date
