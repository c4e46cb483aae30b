WITH kept AS (
    SELECT * FROM $dated
    WHERE reserved_days IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY country, city, listing_id, date ORDER BY delivered_at DESC, reserved_days DESC
    )
)
SELECT country, city, k.date, count(*) AS listing_count,
    sum(k.reserved_days)::BIGINT AS reserved_days,
    sum(p.reserved_days)::BIGINT AS previous_reserved_days,
    sum(k.reserved_days) / nullif(sum(p.reserved_days), 0) - 1 AS growth_rate
FROM kept k JOIN kept p USING (country, city, listing_id, month)
WHERE p.year = k.year - 1
GROUP BY country, city, k.date
