WITH files AS (
    SELECT 'listings' AS folder, * FROM listing_files
    UNION ALL SELECT 'monthly', * FROM monthly_files
),
names AS (
    SELECT *, if(file_name GLOB '*_*_*', string_split(file_name, '_'), NULL) AS pieces
    FROM files
    WHERE file_name GLOB '*.csv'
)
SELECT pieces[1] AS country, pieces[2] AS city,
    count(*) FILTER (folder = 'listings') AS listing_file_count,
    count(*) FILTER (folder = 'monthly') AS monthly_file_count,
    count(*) FILTER (pieces IS NULL OR NOT starts_with(pieces[3], folder)) AS suspect_count,
    max(delivered_at) AS last_delivered_at
FROM names
GROUP BY ALL
