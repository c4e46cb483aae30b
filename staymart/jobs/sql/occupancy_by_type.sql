SELECT $country_label AS country_name, $type_label AS listing_type,
    $rounded_occupancy AS avg_occupancy, count(DISTINCT listing_id) AS listing_count
FROM $pairs
GROUP BY ROLLUP (country, listing_type)
