SELECT listing_id, date_id, country_id, vacant_days, reserved_days,
    length_of_stay_avg AS avg_length_of_stay, occupancy, rate_avg, native_revenue
FROM $months
LEFT JOIN $dim_country ON country = country_name
JOIN $dim_date ON first_day IS NOT DISTINCT FROM date_actual
