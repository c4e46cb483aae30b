WITH listing_defects AS (
    SELECT listing_id, delivered_at, CASE
        WHEN country IS NULL OR city IS NULL OR listing_type IS NULL OR room_type IS NULL
            THEN 'missing_value'
        WHEN greatest(length(country), length(city), length(cancellation_policy)) > 100
            OR greatest(length(listing_type), length(room_type)) > 50
            OR length(listing_name) > 255 OR length(currency) > 5 OR abs(rating_overall) >= 999.995
            OR greatest(abs(ttm_revenue), abs(ttm_avg_rate)) >= 1e13 - 0.005 THEN 'overflow'
    END AS defect
    FROM listings_data
),
candidates(table_name, key, delivered_at, row_no, defect) AS (
    SELECT 'dim_listing', [listing_id::TEXT], delivered_at, NULL::BIGINT, defect FROM listing_defects
    UNION ALL SELECT DISTINCT 'dim_country', [country], NULL, NULL,
        if(length(country) > 100, 'overflow', NULL)
    FROM $country_rows
    UNION ALL SELECT DISTINCT 'dim_date', [date], NULL, NULL,
        if(first_day IS NULL, 'missing_value', NULL)
    FROM $months
    UNION ALL SELECT 'fact_monthly', [listing_id::TEXT, date], delivered_at, NULL, CASE
        WHEN country IS NULL OR first_day IS NULL THEN 'missing_value'
        WHEN length(country) > 100 OR abs(occupancy) >= 999.995
            OR abs(length_of_stay_avg) >= 1e10 - 0.005
            OR greatest(abs(rate_avg), abs(native_revenue)) >= 1e13 - 0.005 THEN 'overflow'
        WHEN listing_id NOT IN (SELECT listing_id FROM listing_defects WHERE defect IS NULL)
            THEN 'orphan'
    END
    FROM $months
    UNION ALL SELECT 'fact_tourism', [country, year::TEXT], NULL, row_no, CASE
        WHEN country IS NULL THEN 'missing_value'
        WHEN length(country) > 100 OR abs(tourism_expenditure) >= 1e13 - 0.005 OR greatest(
            abs(total_arrivals), abs(arrivals_personal), abs(arrivals_business), abs(total_departures)
        ) >= 2 ** 63 THEN 'overflow'
    END
    FROM tourism_data
    UNION ALL SELECT 'fact_weather', [country, month], NULL, row_no, CASE
        WHEN country IS NULL OR list_position($month_names, month) IS NULL THEN 'missing_value'
        WHEN length(country) > 100 OR abs(hours_of_sunshine) >= 1e13 - 0.005 OR greatest(
            abs(min_temp), abs(mean_temp), abs(max_temp), abs(precipitation)
        ) >= 1e10 - 0.005 THEN 'overflow'
    END
    FROM weather_data
),
copies AS (
    SELECT *, row_number() OVER (
        PARTITION BY table_name, key, defect ORDER BY delivered_at, row_no
    ) AS copy_no
    FROM candidates
)
SELECT table_name, coalesce(defect, if(copy_no = 1, 'loaded', 'repeated_key')) AS outcome,
    count(*) AS row_count, max(delivered_at) AS last_delivered_at, sum(row_no)::BIGINT AS row_no_sum
FROM copies
GROUP BY ALL
