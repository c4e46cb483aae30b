SELECT listing_id, date, reserved_days, occupancy, rate_avg, revenue, delivered_at
FROM $dated
QUALIFY 1 = row_number() OVER (
    PARTITION BY listing_id, date
    ORDER BY delivered_at DESC, reserved_days DESC, occupancy DESC, rate_avg DESC, revenue DESC
)
