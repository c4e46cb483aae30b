WITH texts AS (
    SELECT listing_id, guests, bedrooms, rating_overall, ttm_revenue, ttm_avg_rate,
        list_filter(
            [COLUMNS('name|country|city|type|currency|policy')],
            lambda t: t NOT IN (
                '', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None',
                'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'
            )
        )[1]
    FROM listings_data
)
SELECT listing_id, listing_name, country, city, listing_type, room_type, currency, guests,
    bedrooms, cancellation_policy, rating_overall, ttm_revenue, ttm_avg_rate
FROM texts
