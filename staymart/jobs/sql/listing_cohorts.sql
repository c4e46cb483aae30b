WITH booked AS (SELECT * FROM $dated WHERE reserved_days > 0),
members AS (
    SELECT listing_id, min(year) AS cohort_year, count(*) OVER (PARTITION BY min(year)) AS size
    FROM booked
    GROUP BY listing_id
)
SELECT cohort_year, year, count(DISTINCT listing_id) AS listing_count,
    sum(reserved_days) / listing_count AS avg_reserved_days, listing_count / size AS retention
FROM booked JOIN members USING (listing_id)
GROUP BY cohort_year, year, size
