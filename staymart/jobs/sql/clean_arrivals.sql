WITH purposes AS (
    SELECT release_id, country, year,
        first(cell_number ORDER BY row_no) FILTER (unnamed_6 = 'Personal') AS personal,
        first(cell_number ORDER BY row_no)
            FILTER (unnamed_6 = 'Business and professional') AS business
    FROM $sheet_cells
    WHERE sheet = 'Inbound Tourism-Purpose' AND unnamed_4 IS NULL AND unnamed_6 IS NOT NULL
    GROUP BY ALL
)
SELECT release_id, country, year, personal + business AS total_arrivals,
    personal AS arrivals_personal, business AS arrivals_business
FROM purposes
