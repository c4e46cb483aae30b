SELECT country, month(first_day) AS month, occupancy FROM $months WHERE country IS NOT NULL
