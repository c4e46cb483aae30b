SELECT date, count(*) FILTER (delivered_at < '2025-01-01') AS rows_before, count(*) AS rows_after,
    max(delivered_at) >= '2025-01-01' AS replaced
FROM monthly_data
GROUP BY date
