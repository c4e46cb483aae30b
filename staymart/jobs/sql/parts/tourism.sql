SELECT * FROM tourism_data
QUALIFY row_number() OVER (PARTITION BY country, year ORDER BY row_no) = 1
