WITH levels AS (
    SELECT (3 - bit_count(grouping(region_name, country, city)))::INT AS depth,
        [region_name, country, city] AS path, count(DISTINCT listing_id) AS listing_count,
        sum(reserved_days)::BIGINT AS reserved_days, sum(revenue) AS revenue
    FROM monthly_data LEFT JOIN country_regions USING (country)
    WHERE country IS NOT NULL
    GROUP BY ROLLUP (region_name, country, city)
)
SELECT l.depth, if(l.depth < 1, 'ALL REGIONS', l.path[1]) AS region_name,
    if(l.depth < 2, 'ALL COUNTRIES', l.path[2]) AS country_name,
    if(l.depth < 3, 'ALL CITIES', l.path[3]) AS city, l.listing_count, l.reserved_days, l.revenue,
    l.reserved_days / nullif(parent.reserved_days, 0) AS parent_share
FROM levels l
LEFT JOIN levels parent
    ON parent.depth = l.depth - 1 AND parent.path[:parent.depth] = l.path[:l.depth - 1]
