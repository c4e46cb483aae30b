SELECT $country_label AS country_name,
    if(grouping(quarter_no) = 1, 'ALL QUARTERS', quarter_no::TEXT) AS quarter,
    $month_label AS month, count(reserved_days) AS value_count,
    avg(reserved_days) AS avg_reserved_days
FROM (SELECT *, quarter(first_day) AS quarter_no FROM $dated WHERE country IS NOT NULL)
GROUP BY ROLLUP (country, quarter_no, month)
