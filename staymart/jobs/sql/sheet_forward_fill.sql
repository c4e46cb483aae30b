SELECT r.row_no, r.release_id, r.sheet, label.country, label.row_no AS label_row_no
FROM sheet_rows r
ASOF LEFT JOIN (SELECT * FROM sheet_rows WHERE country IS NOT NULL) AS label
    ON label.release_id = r.release_id AND label.sheet = r.sheet AND r.row_no >= label.row_no
