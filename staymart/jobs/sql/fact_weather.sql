SELECT country_id, month, mean_temp, min_temp, max_temp, precipitation, hours_of_sunshine
FROM $weather LEFT JOIN $dim_country ON country = country_name
