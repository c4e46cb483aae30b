WITH cells AS (
    SELECT 'listings_data' AS table_name,
        coalesce(list(COLUMNS('guests|bedrooms|rating_overall|ttm_')::DOUBLE), [])
    FROM listings_data
    UNION ALL BY NAME
    SELECT 'monthly_data' AS table_name,
        coalesce(list(COLUMNS('_days|_avg|occupancy|revenue')::DOUBLE), [])
    FROM monthly_data
    UNION ALL BY NAME
    SELECT 'tourism_data' AS table_name,
        coalesce(list(COLUMNS(* EXCLUDE (row_no, country))::DOUBLE), [])
    FROM tourism_data
    UNION ALL BY NAME
    SELECT 'weather_data' AS table_name,
        coalesce(list(COLUMNS(* EXCLUDE (row_no, country, month))::DOUBLE), [])
    FROM weather_data
)
SELECT table_name, column_name, len(numbers) AS row_count,
    len(numbers) - list_count(numbers) AS null_count,
    list_unique([n + 0.0 FOR n IN numbers])::BIGINT AS distinct_count,
    list_min(numbers) AS min_value, list_max(numbers) AS max_value, list_avg(numbers) AS mean_value
FROM (UNPIVOT cells ON COLUMNS(* EXCLUDE table_name) INTO NAME column_name VALUE numbers)
