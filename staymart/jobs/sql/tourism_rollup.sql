SELECT $country_label AS country_name, $year_label AS year,
    sum(total_arrivals) AS total_arrivals, sum(total_departures) AS total_departures,
    round(avg(arrivals_personal)::DECIMAL(38, 8))::DOUBLE AS avg_personal_arrivals,
    round(avg(arrivals_business)::DECIMAL(38, 8))::DOUBLE AS avg_business_arrivals
FROM $tourism
WHERE country IS NOT NULL
GROUP BY ROLLUP (country, year)
