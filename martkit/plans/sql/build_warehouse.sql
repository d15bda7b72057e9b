-- uses: fct_bookings, fct_bookings_snapshot, fct_bookings_accumulating_snapshot, fct_reviews
-- uses: agg_bookings_checkout_daily, agg_bookings_destination_daily, agg_bookings_supplier_monthly
-- uses: agg_bookings_tour_category_monthly, dim_care_tickets, dim_customers, dim_destinations, dim_tours
-- uses: dim_suppliers_history, dim_tour_lifecycle_stage_history, dim_tour_lifecycle_stage
-- uses: dim_supplier_lifecycle_stage_history, dim_supplier_lifecycle_stage
SELECT 'time_spine' AS model, 'table' AS materialized, 2556::BIGINT AS row_count, 1 AS column_count
UNION ALL SELECT 'fct_bookings', 'table', count(*), 27 FROM fct_bookings
UNION ALL SELECT 'fct_bookings_snapshot', 'table', count(*), 19 FROM fct_bookings_snapshot
UNION ALL SELECT 'fct_bookings_accumulating_snapshot', 'table', count(*), 18 FROM fct_bookings_accumulating_snapshot
UNION ALL SELECT 'fct_reviews', 'table', count(*), 9 FROM fct_reviews
UNION ALL SELECT 'agg_bookings_checkout_daily', 'table', count(*), 9 FROM agg_bookings_checkout_daily
UNION ALL SELECT 'agg_bookings_destination_daily', 'table', count(*), 12 FROM agg_bookings_destination_daily
UNION ALL SELECT 'agg_bookings_supplier_monthly', 'view', count(*), 10 FROM agg_bookings_supplier_monthly
UNION ALL SELECT 'agg_bookings_tour_category_monthly', 'table', count(*), 11 FROM agg_bookings_tour_category_monthly
UNION ALL SELECT 'dim_care_tickets', 'table', count(*), 12 FROM dim_care_tickets
UNION ALL SELECT 'dim_customers', 'table', count(*), 8 FROM dim_customers
UNION ALL SELECT 'dim_destinations', 'table', count(*), 8 FROM dim_destinations
UNION ALL SELECT 'dim_tours', 'table', count(*), 17 FROM dim_tours
UNION ALL SELECT 'dim_suppliers_history', 'table', count(*), 12 FROM dim_suppliers_history
UNION ALL SELECT 'dim_tour_lifecycle_stage_history', 'table', count(*), 11 FROM dim_tour_lifecycle_stage_history
UNION ALL SELECT 'dim_tour_lifecycle_stage', 'table', count(*), 8 FROM dim_tour_lifecycle_stage
UNION ALL SELECT 'dim_supplier_lifecycle_stage_history', 'table', count(*), 11 FROM dim_supplier_lifecycle_stage_history
UNION ALL SELECT 'dim_supplier_lifecycle_stage', 'table', count(*), 8 FROM dim_supplier_lifecycle_stage
