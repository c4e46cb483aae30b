SELECT filter_name, option_value,
    row_number() OVER (PARTITION BY filter_name ORDER BY option_value)::INT AS position,
    count(DISTINCT listing_id) AS listing_count
FROM listings_data UNPIVOT (option_value FOR filter_name IN (country, listing_type, room_type))
GROUP BY filter_name, option_value
