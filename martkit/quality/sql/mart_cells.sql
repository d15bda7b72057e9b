-- Every value of every mart as text, with its column.
-- uses: fct_bookings, fct_bookings_snapshot, fct_bookings_accumulating_snapshot, fct_reviews
-- uses: agg_bookings_checkout_daily, agg_bookings_destination_daily, agg_bookings_supplier_monthly
-- uses: agg_bookings_tour_category_monthly, dim_care_tickets, dim_customers, dim_destinations, dim_tours
-- uses: dim_suppliers_history, dim_tour_lifecycle_stage_history, dim_tour_lifecycle_stage
-- uses: dim_supplier_lifecycle_stage_history, dim_supplier_lifecycle_stage
SELECT 'fct_bookings' AS model, *
FROM (SELECT COLUMNS(*)::VARCHAR FROM fct_bookings)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'fct_bookings_snapshot' AS model, *
FROM (SELECT COLUMNS(*)::VARCHAR FROM fct_bookings_snapshot)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'fct_bookings_accumulating_snapshot' AS model, *
FROM (SELECT COLUMNS(*)::VARCHAR FROM fct_bookings_accumulating_snapshot)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'fct_reviews' AS model, *
FROM (SELECT COLUMNS(*)::VARCHAR FROM fct_reviews)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'agg_bookings_checkout_daily' AS model, *
FROM (SELECT COLUMNS(*)::VARCHAR FROM agg_bookings_checkout_daily)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'agg_bookings_destination_daily' AS model, *
FROM (SELECT COLUMNS(*)::VARCHAR FROM agg_bookings_destination_daily)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'agg_bookings_supplier_monthly' AS model, *
FROM (SELECT COLUMNS(*)::VARCHAR FROM agg_bookings_supplier_monthly)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'agg_bookings_tour_category_monthly' AS model, *
FROM (SELECT COLUMNS(*)::VARCHAR FROM agg_bookings_tour_category_monthly)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'dim_care_tickets' AS model, *
FROM (SELECT COLUMNS(*)::VARCHAR FROM dim_care_tickets)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'dim_customers' AS model, *
FROM (SELECT COLUMNS(*)::VARCHAR FROM dim_customers)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'dim_destinations' AS model, *
FROM (SELECT COLUMNS(*)::VARCHAR FROM dim_destinations)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'dim_tours' AS model, *
FROM (SELECT COLUMNS(*)::VARCHAR FROM dim_tours)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'dim_suppliers_history' AS model, *
FROM (SELECT COLUMNS(*)::VARCHAR FROM dim_suppliers_history)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'dim_tour_lifecycle_stage_history' AS model, *
FROM (SELECT COLUMNS(*)::VARCHAR FROM dim_tour_lifecycle_stage_history)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'dim_tour_lifecycle_stage' AS model, *
FROM (SELECT COLUMNS(*)::VARCHAR FROM dim_tour_lifecycle_stage)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'dim_supplier_lifecycle_stage_history' AS model, *
FROM (SELECT COLUMNS(*)::VARCHAR FROM dim_supplier_lifecycle_stage_history)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'dim_supplier_lifecycle_stage' AS model, *
FROM (SELECT COLUMNS(*)::VARCHAR FROM dim_supplier_lifecycle_stage)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
