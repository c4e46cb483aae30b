WITH defects AS (
    SELECT date, listing_id, CASE
        WHEN country IS NULL OR first_day IS NULL THEN 'missing_value'
        WHEN abs(occupancy) >= 999.995 OR abs(length_of_stay_avg) >= 1e10 - 0.005
            OR greatest(abs(rate_avg), abs(native_revenue)) >= 1e13 - 0.005 THEN 'overflow'
        WHEN listing_id NOT IN (SELECT listing_id FROM listings_data) THEN 'orphan'
    END AS defect
    FROM $months
),
copies AS (
    SELECT *, row_number() OVER (PARTITION BY listing_id, date, defect) AS copy_no FROM defects
)
SELECT date, coalesce(defect, if(copy_no = 1, 'loaded', 'repeated_key')) AS outcome,
    count(*) AS row_count, count(DISTINCT listing_id) AS listing_count
FROM copies
GROUP BY ALL
