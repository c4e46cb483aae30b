SELECT *, year(first_day)::INT AS year, month(first_day)::INT AS month
FROM $months
WHERE first_day IS NOT NULL
