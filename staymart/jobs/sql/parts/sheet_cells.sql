-- The non-blank year cells below a sheet's first country.
SELECT c.*, f.country, r.unnamed_4, r.unnamed_5, r.unnamed_6
FROM $sheet_unpivot_years c
JOIN $sheet_forward_fill f USING (row_no)
JOIN sheet_rows r USING (row_no)
WHERE f.country IS NOT NULL AND c.cell_text IS NOT NULL
