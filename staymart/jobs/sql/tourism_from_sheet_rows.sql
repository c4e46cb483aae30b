SELECT * REPLACE (lower(country) AS country)
FROM $clean_arrivals a
LEFT JOIN $clean_expenditure e USING (release_id, country, year)
LEFT JOIN $clean_departures d USING (release_id, country, year)
