SELECT country,
    row_number() OVER (PARTITION BY country ORDER BY sum(m.reserved_days) DESC, city)::INT
        AS city_rank,
    city, sum(m.reserved_days)::BIGINT AS reserved_days, count(DISTINCT listing_id) AS listing_count
FROM monthly_data m
WHERE country IS NOT NULL AND city IS NOT NULL AND m.reserved_days IS NOT NULL
GROUP BY country, city
QUALIFY city_rank <= 5
