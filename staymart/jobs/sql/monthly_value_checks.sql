SELECT country, count(*) AS row_count,
    count(*) FILTER (vacant_days::BIGINT + reserved_days <> day(last_day(first_day))) AS bad_days,
    count(*) FILTER (occupancy < 0 OR occupancy > 1) AS bad_occupancy,
    count(*) FILTER (abs(occupancy - reserved_days / day(last_day(first_day))) > 0.0011)
        AS occupancy_mismatch,
    count(*) FILTER (rate_avg < 0 OR native_revenue < 0 OR revenue < 0) AS negative_amount,
    count(*) FILTER (first_day IS NULL) AS bad_date
FROM $months
GROUP BY country
