SELECT country, city,
    avg(occupancy) FILTER (month = 1) AS m01, avg(occupancy) FILTER (month = 2) AS m02,
    avg(occupancy) FILTER (month = 3) AS m03, avg(occupancy) FILTER (month = 4) AS m04,
    avg(occupancy) FILTER (month = 5) AS m05, avg(occupancy) FILTER (month = 6) AS m06,
    avg(occupancy) FILTER (month = 7) AS m07, avg(occupancy) FILTER (month = 8) AS m08,
    avg(occupancy) FILTER (month = 9) AS m09, avg(occupancy) FILTER (month = 10) AS m10,
    avg(occupancy) FILTER (month = 11) AS m11, avg(occupancy) FILTER (month = 12) AS m12,
    avg(occupancy) AS all_months
FROM $dated
WHERE country IS NOT NULL AND city IS NOT NULL
GROUP BY country, city
