SELECT $country_label AS country_name, $month_label AS month, count(*) AS row_count,
    $rounded_occupancy AS avg_occupancy
FROM $country_months
GROUP BY ROLLUP (country, month)
