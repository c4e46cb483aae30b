WITH demand AS (
    SELECT country, year(first_day)::INT AS year, month(first_day)::INT AS month,
        sum(reserved_days)::BIGINT AS reserved_days, avg(occupancy) AS avg_occupancy
    FROM $months
    WHERE country IS NOT NULL
    GROUP BY ALL
),
supply AS (
    SELECT country, count(DISTINCT listing_id) AS country_listings FROM listings_data GROUP BY ALL
)
SELECT country AS country_name, year, month, reserved_days, avg_occupancy, country_listings,
    mean_temp, precipitation, total_arrivals AS year_arrivals
FROM demand
LEFT JOIN supply USING (country)
LEFT JOIN $weather w USING (country, month)
LEFT JOIN $tourism t USING (country, year)
