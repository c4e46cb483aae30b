SELECT row_no, name[2:]::INT AS year, release_id, sheet, cell_text,
    CASE WHEN regexp_full_match(cell_text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
        AND isfinite(try_cast(cell_text AS DOUBLE)) THEN cell_text::DOUBLE END AS cell_number
FROM sheet_rows UNPIVOT INCLUDE NULLS (cell_text FOR name IN (COLUMNS('^y[0-9]+\z')))
