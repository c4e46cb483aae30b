SELECT *
FROM (SELECT * REPLACE (list_position($month_names, month) AS month) FROM weather_data)
QUALIFY row_number() OVER (PARTITION BY country, month ORDER BY row_no) = 1
