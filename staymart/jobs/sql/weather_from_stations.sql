WITH means AS (
    SELECT measure, country, month_name, avg(reading) AS mean
    FROM $station_unpivot_months
    WHERE country IS NOT NULL
    GROUP BY ALL
)
SELECT lower(country) AS country, month_name AS month, low.mean AS min_temp,
    middle.mean AS mean_temp, high.mean AS max_temp, rain.mean AS precipitation,
    sun.mean AS hours_of_sunshine
FROM (FROM means WHERE measure = 'min_temp') low
LEFT JOIN (FROM means WHERE measure = 'mean_temp') middle USING (country, month_name)
LEFT JOIN (FROM means WHERE measure = 'max_temp') high USING (country, month_name)
LEFT JOIN (FROM means WHERE measure = 'precipitation') rain USING (country, month_name)
LEFT JOIN (FROM means WHERE measure = 'hours_of_sunshine') sun USING (country, month_name)
