SELECT release_id, country, year, cell_number AS tourism_expenditure
FROM $sheet_cells
WHERE sheet = 'Inbound Tourism-Expenditure' AND unnamed_5 = 'Travel' AND cell_number IS NOT NULL
