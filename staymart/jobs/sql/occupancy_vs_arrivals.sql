SELECT $country_label AS country_name, $year_label AS year, $rounded_occupancy AS avg_occupancy,
    round(avg(total_arrivals)::DECIMAL(38, 8))::DOUBLE AS avg_arrivals
FROM $tourism t
LEFT JOIN (SELECT country, year, $rounded_occupancy AS occupancy FROM $dated GROUP BY ALL) y
    USING (country, year)
WHERE country IS NOT NULL
GROUP BY ROLLUP (country, year)
