SELECT country, measure, month, count(reading) AS reading_count,
    count(*) - count(reading) AS missing_count,
    count(DISTINCT station_id) FILTER (reading IS NOT NULL) AS station_count,
    avg(reading) AS mean_value,
    EXISTS (FROM station_normals s WHERE s.country = r.country AND s.measure = 'min_temp')
        AS has_min_temp
FROM $station_unpivot_months r
WHERE country IS NOT NULL
GROUP BY country, measure, month
