SELECT date_trunc('week', delivered_at)::DATE AS week_start, country, count(*) AS row_count,
    count(*) FILTER (date_diff('month', first_day, delivered_at) > 1) AS late_count,
    max(date_diff('month', first_day, delivered_at))::INT AS max_delay
FROM $months
GROUP BY ALL
