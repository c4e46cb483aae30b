WITH demand AS (
    SELECT country, month, round(avg(occupancy), 12) AS demand
    FROM $dated
    WHERE occupancy IS NOT NULL
    GROUP BY ALL
)
SELECT country,
    count(mean_temp)::INT AS temp_months,
    nullif(corr(demand, mean_temp), 'NaN') AS temp_correlation,
    count(precipitation)::INT AS rain_months,
    nullif(corr(demand, precipitation), 'NaN') AS rain_correlation
FROM demand JOIN $weather w USING (country, month)
GROUP BY country
