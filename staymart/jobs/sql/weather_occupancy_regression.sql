WITH moments AS (
    SELECT country, count(*) AS row_count, avg(occupancy) AS y, avg(mean_temp) AS t,
        avg(precipitation) AS r, var_pop(occupancy) AS yy, var_pop(mean_temp) AS tt,
        var_pop(precipitation) AS rr, covar_pop(mean_temp, precipitation) AS tr,
        covar_pop(mean_temp, occupancy) AS ty, covar_pop(precipitation, occupancy) AS ry
    FROM $dated m JOIN $weather w USING (country, month)
    WHERE occupancy BETWEEN 0 AND 1 AND mean_temp IS NOT NULL AND precipitation IS NOT NULL
    GROUP BY country
),
slopes AS (
    SELECT *, if(tt * rr > 0 AND abs(tr) <= 0.9999 * sqrt(tt * rr), tt * rr - tr * tr, NULL) AS d,
        (ty * rr - ry * tr) / d AS temp_slope, (ry * tt - ty * tr) / d AS rain_slope
    FROM moments
)
SELECT country, row_count, y - temp_slope * t - rain_slope * r AS intercept, temp_slope,
    rain_slope, (temp_slope * ty + rain_slope * ry) / nullif(yy, 0) AS r_squared
FROM slopes
