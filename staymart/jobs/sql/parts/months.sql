-- The monthly rows, with the first day of their month; null if the date is no valid month.
SELECT *,
    CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}') AND date NOT LIKE '0000%'
        THEN try_cast(date || '-01' AS DATE) END AS first_day
FROM monthly_data
