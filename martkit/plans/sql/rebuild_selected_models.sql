-- uses: build_warehouse, test_mart_layer
WITH selected(model, parent) AS (VALUES
    ('fct_bookings', NULL),
    ('fct_bookings_snapshot', 'fct_bookings'),
    ('agg_bookings_checkout_daily', 'fct_bookings'),
    ('agg_bookings_destination_daily', 'fct_bookings'),
    ('agg_bookings_supplier_monthly', 'fct_bookings'),
    ('agg_bookings_tour_category_monthly', 'fct_bookings'),
    ('dim_tour_lifecycle_stage_history', NULL),
    ('dim_tour_lifecycle_stage', 'dim_tour_lifecycle_stage_history'),
    ('dim_supplier_lifecycle_stage_history', 'dim_tour_lifecycle_stage_history')
), tested AS (
    SELECT model, count(*) FILTER (status = 'fail')::INTEGER AS failed FROM test_mart_layer GROUP BY model
)
SELECT selected.model,
       CASE WHEN upstream.failed > 0 THEN 'skipped' WHEN own.failed > 0 THEN 'failed' ELSE 'passed' END AS status,
       if(status = 'skipped', NULL, built.row_count) AS row_count,
       if(status = 'skipped', NULL, own.failed) AS failed_tests
FROM selected
JOIN build_warehouse built USING (model)
JOIN tested own USING (model)
LEFT JOIN tested upstream ON upstream.model = parent
