SELECT row_number() OVER (ORDER BY first_day NULLS LAST)::INT AS date_id, first_day AS date_actual,
    year(first_day)::INT AS year, month(first_day)::INT AS month, day(first_day)::INT AS day
FROM $months
GROUP BY first_day
