SELECT release_id, country, year, cell_number AS total_departures
FROM $sheet_cells
WHERE sheet = 'Outbound Tourism-Departures' AND unnamed_6 IS NULL AND cell_number IS NOT NULL
