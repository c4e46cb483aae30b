SELECT country_id, year, total_arrivals, total_departures, tourism_expenditure,
    arrivals_personal, arrivals_business
FROM $tourism LEFT JOIN $dim_country ON country = country_name
