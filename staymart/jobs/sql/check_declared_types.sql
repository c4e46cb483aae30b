WITH overflows AS (
    SELECT 'dim_country' AS table_name, count(*) AS row_count,
        MAP {'country_name': count(*) FILTER (length(country_name) > 100)} AS counts
    FROM $dim_country
    UNION ALL SELECT 'dim_listing', count(*), MAP {
        'listing_name': count(*) FILTER (length(listing_name) > 255),
        'city': count(*) FILTER (length(city) > 100),
        'listing_type': count(*) FILTER (length(listing_type) > 50),
        'room_type': count(*) FILTER (length(room_type) > 50),
        'currency_code': count(*) FILTER (length(currency) > 5),
        'cancellation_policy': count(*) FILTER (length(cancellation_policy) > 100),
        'rating_overall': count(*) FILTER (abs(rating_overall) >= 999.995),
        'ttm_revenue': count(*) FILTER (abs(ttm_revenue) >= 1e13 - 0.005),
        'ttm_avg_rate': count(*) FILTER (abs(ttm_avg_rate) >= 1e13 - 0.005)}
    FROM listings_data
    UNION ALL SELECT 'fact_weather', count(*), MAP {
        'mean_temp': count(*) FILTER (abs(mean_temp) >= 1e10 - 0.005),
        'min_temp': count(*) FILTER (abs(min_temp) >= 1e10 - 0.005),
        'max_temp': count(*) FILTER (abs(max_temp) >= 1e10 - 0.005),
        'precipitation': count(*) FILTER (abs(precipitation) >= 1e10 - 0.005),
        'hours_of_sunshine': count(*) FILTER (abs(hours_of_sunshine) >= 1e13 - 0.005)}
    FROM $weather
    UNION ALL SELECT 'fact_tourism', count(*), MAP {
        'total_arrivals': count(*) FILTER (abs(total_arrivals) >= 2 ** 63),
        'total_departures': count(*) FILTER (abs(total_departures) >= 2 ** 63),
        'tourism_expenditure': count(*) FILTER (abs(tourism_expenditure) >= 1e13 - 0.005),
        'arrivals_personal': count(*) FILTER (abs(arrivals_personal) >= 2 ** 63),
        'arrivals_business': count(*) FILTER (abs(arrivals_business) >= 2 ** 63)}
    FROM $tourism
    UNION ALL SELECT 'fact_monthly', count(*), MAP {
        'avg_length_of_stay': count(*) FILTER (abs(length_of_stay_avg) >= 1e10 - 0.005),
        'occupancy': count(*) FILTER (abs(occupancy) >= 999.995),
        'rate_avg': count(*) FILTER (abs(rate_avg) >= 1e13 - 0.005),
        'native_revenue': count(*) FILTER (abs(native_revenue) >= 1e13 - 0.005)}
    FROM monthly_data
)
SELECT table_name, unnest(map_keys(counts)) AS column_name, row_count,
    unnest(map_values(counts)) AS overflow_count
FROM overflows
