WITH figures AS (
    SELECT lower(country) AS country, year, unnamed_6 AS purpose, release_id,
        arg_min(cell_number, row_no) AS figure
    FROM $sheet_cells
    WHERE sheet = 'Inbound Tourism-Purpose' AND unnamed_4 IS NULL AND cell_number IS NOT NULL
        AND unnamed_6 IN ('Personal', 'Business and professional')
    GROUP BY ALL
)
SELECT country, year, purpose, count(*) AS release_count, max(release_id) AS latest_release_id,
    list(figure ORDER BY release_id DESC)[1] AS latest_value,
    list(figure ORDER BY release_id DESC)[2] AS previous_value,
    min(figure) AS min_value, max(figure) AS max_value
FROM figures
GROUP BY ALL
