-- uses: fct_bookings, booking_milestones, booking_cancellation_timing, dim_tours, tour_online_daily
-- uses: accepted_source_values
WITH cells(model, column_name, value, tests) AS (
    SELECT 'bookings_enriched', 'booking_id', booking_id::VARCHAR, ['unique', 'not_null'] FROM fct_bookings
    UNION ALL SELECT 'booking_milestones', 'booking_id', booking_id, ['unique', 'not_null'] FROM booking_milestones
    UNION ALL SELECT 'booking_cancellation_timing', 'booking_id', booking_id, ['unique', 'not_null']
              FROM booking_cancellation_timing
    UNION ALL SELECT 'booking_cancellation_timing', 'booking_status', booking_status, ['accepted_values']
              FROM booking_cancellation_timing
    UNION ALL SELECT 'tours_enriched', 'tour_id', tour_id, ['unique', 'not_null'] FROM dim_tours
    UNION ALL SELECT 'tour_online_daily', unnest(['calendar_date', 'tour_id', 'supplier_id']),
                     unnest([calendar_date::VARCHAR, tour_id::VARCHAR, supplier_id::VARCHAR]), ['not_null']
              FROM tour_online_daily
), counted AS (
    SELECT *, count(*) AS copies FROM cells GROUP BY ALL
)
SELECT model, column_name, test,
       CASE test WHEN 'unique' THEN count(value) FILTER (copies > 1)
                 WHEN 'not_null' THEN ifnull(max(copies) FILTER (value IS NULL), 0)
                 ELSE count(*) FILTER (NOT list_contains(accepted, value)) END AS failures,
       if(failures = 0, 'pass', 'fail') AS status
FROM (SELECT *, unnest(tests) AS test FROM counted) LEFT JOIN accepted_source_values USING (column_name)
GROUP BY model, column_name, test
