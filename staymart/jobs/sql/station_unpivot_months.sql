SELECT station_id, measure, country, unnest($month_names) AS month_name,
    unnest(range(1, 13))::INT AS month,
    nullif(unnest([jan, feb, mar, apr, may, jun, jul, aug, sep, oct, nov, "dec"]), -99.9) AS reading
FROM station_normals
