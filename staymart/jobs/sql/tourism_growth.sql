SELECT t.country, t.year, t.total_arrivals, p.total_arrivals AS previous_arrivals,
    t.total_arrivals - p.total_arrivals AS arrivals_change,
    (t.total_arrivals - p.total_arrivals) / nullif(p.total_arrivals, 0) AS growth_rate
FROM $tourism t LEFT JOIN $tourism p ON p.country = t.country AND p.year = t.year::BIGINT - 1
WHERE t.country IS NOT NULL
