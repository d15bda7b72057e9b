-- uses: fct_bookings, fct_reviews, fct_bookings_snapshot, fct_bookings_accumulating_snapshot
-- uses: agg_bookings_destination_daily
WITH described(model, grain, time) AS (
    SELECT 'fct_bookings', booking_id::VARCHAR, coalesce(checkout_at, created_at) FROM fct_bookings
    UNION ALL SELECT 'fct_reviews', review_id, coalesce(created_at, review_date) FROM fct_reviews
    UNION ALL SELECT 'fct_bookings_snapshot', snapshot_date || '/' || booking_id, snapshot_at
              FROM fct_bookings_snapshot
    UNION ALL SELECT 'fct_bookings_accumulating_snapshot', booking_id,
                     coalesce(pending_at, confirmed_at, cancellation_requested_at, cancelled_at)
              FROM fct_bookings_accumulating_snapshot
    UNION ALL SELECT 'agg_bookings_destination_daily', checkout_date || '/' || destination_id, checkout_date
              FROM agg_bookings_destination_daily
), models AS (
    SELECT unnest(['fct_bookings', 'fct_reviews', 'fct_bookings_snapshot', 'fct_bookings_accumulating_snapshot',
                   'agg_bookings_destination_daily']) AS name
)
SELECT name AS model, count(described.model) AS row_count, row_count - count(grain) AS null_key_rows,
       count(DISTINCT grain) FILTER (copies > 1) AS repeated_keys, row_count - count(time) AS untimed_rows,
       null_key_rows = 0 AND repeated_keys = 0 AND untimed_rows = 0 AS is_valid
FROM models
LEFT JOIN (SELECT *, count(*) OVER (PARTITION BY model, grain) AS copies FROM described) described
       ON described.model = name
GROUP BY name
