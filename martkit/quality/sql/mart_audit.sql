-- uses: test_mart_layer, dq_fact_grain, dq_milestone_order, dq_dimension_coverage, dq_reconcile_aggregates
WITH keyed(model, parts) AS (
    SELECT 'fct_bookings', [booking_id::TEXT] FROM fct_bookings
    UNION ALL SELECT 'fct_reviews', [review_id::TEXT] FROM fct_reviews
    UNION ALL SELECT 'fct_bookings_snapshot', [snapshot_date::TEXT, booking_id::TEXT] FROM fct_bookings_snapshot
    UNION ALL SELECT 'fct_bookings_accumulating_snapshot', [booking_id::TEXT] FROM fct_bookings_accumulating_snapshot
    UNION ALL SELECT 'agg_bookings_checkout_daily', [checkout_date::TEXT] FROM agg_bookings_checkout_daily
    UNION ALL SELECT 'agg_bookings_destination_daily', [checkout_date::TEXT, destination_id::TEXT]
              FROM agg_bookings_destination_daily
    UNION ALL SELECT 'agg_bookings_supplier_monthly', [checkout_month::TEXT, supplier_id::TEXT]
              FROM agg_bookings_supplier_monthly
    UNION ALL SELECT 'agg_bookings_tour_category_monthly', [checkout_month::TEXT, tour_category::TEXT]
              FROM agg_bookings_tour_category_monthly
    UNION ALL SELECT 'dim_care_tickets', [ticket_id::TEXT] FROM dim_care_tickets
    UNION ALL SELECT 'dim_customers', [customer_id::TEXT] FROM dim_customers
    UNION ALL SELECT 'dim_destinations', [destination_id::TEXT] FROM dim_destinations
    UNION ALL SELECT 'dim_tours', [tour_id::TEXT] FROM dim_tours
    UNION ALL SELECT 'dim_tour_lifecycle_stage', [tour_id::TEXT, supplier_id::TEXT] FROM dim_tour_lifecycle_stage
    UNION ALL SELECT 'dim_supplier_lifecycle_stage', [supplier_id::TEXT] FROM dim_supplier_lifecycle_stage
    UNION ALL SELECT 'dim_suppliers_history', [supplier_id::TEXT, version_number::TEXT] FROM dim_suppliers_history
    UNION ALL SELECT 'dim_tour_lifecycle_stage_history', [tour_id::TEXT, supplier_id::TEXT, valid_from::TEXT]
              FROM dim_tour_lifecycle_stage_history
    UNION ALL SELECT 'dim_supplier_lifecycle_stage_history', [supplier_id::TEXT, valid_from::TEXT]
              FROM dim_supplier_lifecycle_stage_history
), versions AS (
    SELECT row_number() OVER () AS number, * FROM (
        SELECT 'dim_suppliers_history' AS model, [supplier_id] AS entity, is_current_version AS is_current,
               valid_from > valid_to AS is_reversed, valid_from AS since, valid_to AS beyond FROM dim_suppliers_history
        UNION ALL SELECT 'dim_tour_lifecycle_stage_history', [tour_id, supplier_id], is_current,
                         valid_from > valid_to, valid_from, valid_to + 1 FROM dim_tour_lifecycle_stage_history
        UNION ALL SELECT 'dim_supplier_lifecycle_stage_history', [supplier_id], is_current,
                         valid_from > valid_to, valid_from, valid_to + 1 FROM dim_supplier_lifecycle_stage_history)
), found(model, rule, failures) AS (
    SELECT model, 'key_not_null', count(*) FILTER (list_count(parts) < len(parts)) FROM keyed GROUP BY model
    UNION ALL SELECT model, 'key_unique', count(*) FILTER (copies > 1)
              FROM (SELECT model, count(*) OVER (PARTITION BY model, parts) AS copies FROM keyed) GROUP BY model
    UNION ALL SELECT model, 'event_time', untimed_rows FROM dq_fact_grain WHERE model LIKE 'fct%'
    UNION ALL SELECT 'fct_bookings_accumulating_snapshot', 'milestone_order', count(DISTINCT booking_id)
              FROM dq_milestone_order
    UNION ALL SELECT 'dim_' || dimension, 'covers_fact', orphan_rows FROM dq_dimension_coverage
    UNION ALL SELECT model, 'reconciles', count(*) FILTER (NOT is_reconciled) FROM dq_reconcile_aggregates GROUP BY 1
    UNION ALL SELECT model, test, failures FROM test_mart_layer WHERE test = 'accepted_values'
    UNION ALL SELECT model, 'one_current', count(*) FILTER (currents > 1)
              FROM (SELECT model, count_if(is_current) AS currents FROM versions GROUP BY model, entity) GROUP BY model
    UNION ALL SELECT model, 'windows', count(*) FILTER (is_reversed OR EXISTS (
                         FROM versions b WHERE b.model = a.model AND b.entity = a.entity AND b.number <> a.number
                          AND greatest(a.since, b.since) < least(a.beyond, b.beyond)
                          AND a.since < a.beyond AND b.since < b.beyond))
              FROM versions a GROUP BY model
)
SELECT model, rule,
       CASE WHEN rule = 'accepted_values' AND model IN ('dim_tours', 'agg_bookings_tour_category_monthly')
            THEN 'SUPPRESSED'
            WHEN failures IS NULL THEN 'NA' WHEN failures = 0 THEN 'PASS' ELSE 'DEVIATES' END AS status,
       failures, avg((failures = 0)::INT) OVER (PARTITION BY model) AS model_pass_rate,
       avg((failures = 0)::INT) OVER () AS pass_rate
FROM (SELECT model, unnest((SELECT list(DISTINCT rule) FROM found)) AS rule FROM test_mart_layer GROUP BY model)
LEFT JOIN found USING (model, rule)
