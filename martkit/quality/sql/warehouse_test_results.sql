-- uses: test_staging_layer, test_intermediate_layer, test_mart_layer, dq_orphan_keys, dq_version_overlaps
WITH related(child, column_name) AS (
    SELECT 'bookings', unnest(['tour_id', 'customer_id', 'supplier_id', 'destination_id'])
    UNION ALL SELECT 'agg_bookings_supplier_monthly', 'supplier_id'
    UNION ALL SELECT 'fct_reviews', unnest(['tour_id', 'supplier_id', 'destination_id'])
), results(model, column_name, test, failures) AS (
    SELECT 'stg_' || table_name, column_name, test, failures FROM test_staging_layer
    UNION ALL SELECT * EXCLUDE (status) FROM test_intermediate_layer
    UNION ALL SELECT * EXCLUDE (status) FROM test_mart_layer
    UNION ALL SELECT if(child = 'bookings', 'booking_cancellation_timing', child), column_name, 'relationships',
                     ifnull(sum(child_rows), 0)::BIGINT
              FROM related LEFT JOIN dq_orphan_keys USING (child, column_name) GROUP BY child, column_name
    UNION ALL SELECT 'agg_bookings_checkout_daily', NULL, 'reconciles',
                     ifnull(sum(confirmed_bookings), 0) <> (SELECT count(*) FROM fct_bookings WHERE NOT is_cancelled)
              FROM agg_bookings_checkout_daily
    UNION ALL SELECT 'fct_bookings_accumulating_snapshot', NULL, 'milestone_order', count(*)
              FROM fct_bookings_accumulating_snapshot WHERE confirmed_at < pending_at
    UNION ALL SELECT 'dim_suppliers_history', NULL, 'no_overlaps', count(*) FROM dq_version_overlaps
)
SELECT *, CASE WHEN failures = 0 THEN 'pass' WHEN test = 'relationships' THEN 'warn' ELSE 'fail' END AS status
FROM results
