SELECT region_name, year, count(*) AS country_count, count(t.total_arrivals) AS reporting_count,
    sum(t.total_arrivals) AS total_arrivals,
    sum(t.total_arrivals) / nullif(sum(sum(t.total_arrivals)) OVER (PARTITION BY year), 0) AS share
FROM $tourism t LEFT JOIN country_regions USING (country)
WHERE country IS NOT NULL
GROUP BY region_name, year
