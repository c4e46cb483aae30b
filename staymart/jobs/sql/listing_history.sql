WITH kept AS (
    SELECT *, (rating_overall, cancellation_policy, room_type) AS state
    FROM listings_data
    QUALIFY 1 = row_number() OVER (
        PARTITION BY listing_id, delivered_at
        ORDER BY rating_overall DESC, cancellation_policy DESC, room_type DESC
    )
),
changes AS (
    SELECT * FROM kept
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY listing_id ORDER BY delivered_at)
)
SELECT listing_id, row_number() OVER timeline::INT AS version_no, rating_overall,
    cancellation_policy, room_type, delivered_at AS valid_from,
    lead(delivered_at) OVER timeline AS valid_to
FROM changes
WINDOW timeline AS (PARTITION BY listing_id ORDER BY delivered_at)
