SELECT $band_label AS rating_group, $country_label AS country_name, $room_label AS room_type,
    $rounded_occupancy AS avg_occupancy, count(DISTINCT listing_id) AS listing_count
FROM $pairs
GROUP BY ROLLUP (band, country, room_type)
