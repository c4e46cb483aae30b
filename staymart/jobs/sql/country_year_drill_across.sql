WITH rentals AS (
    SELECT country, year, count(DISTINCT listing_id) AS listings,
        sum(reserved_days)::BIGINT AS reserved_days, avg(occupancy) AS avg_occupancy
    FROM $dated
    GROUP BY ALL
),
climate AS (
    SELECT country, avg(mean_temp) AS mean_temp FROM $weather WHERE month IS NOT NULL GROUP BY ALL
),
years AS (SELECT * FROM $tourism t FULL JOIN rentals USING (country, year))
SELECT country, year, total_arrivals, tourism_expenditure, coalesce(listings, 0) AS listing_count,
    reserved_days, avg_occupancy, mean_temp
FROM years LEFT JOIN climate USING (country)
WHERE country IS NOT NULL
