SELECT phase, $country_label AS country_name, $type_label AS listing_type,
    $rounded_occupancy AS avg_occupancy, count(DISTINCT listing_id) AS listing_count
FROM (VALUES ('before'), ('after')) phases(phase)
LEFT JOIN $pairs ON phase = 'after' OR paired_at < '2024-01-01'
GROUP BY phase, ROLLUP (country, listing_type)
HAVING country_name IS NOT NULL
