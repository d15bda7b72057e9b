-- uses: agg_bookings_checkout_daily, agg_bookings_destination_daily
-- uses: agg_bookings_supplier_monthly, agg_bookings_tour_category_monthly
WITH aggregates AS (
    SELECT model, count(*) AS aggregate_rows,
           ifnull(sum(COLUMNS('_bookings|total_participants|total_commission')), 0)::BIGINT AS "\0"
    FROM (
        SELECT 'agg_bookings_checkout_daily' AS model, * FROM agg_bookings_checkout_daily
        UNION ALL BY NAME SELECT 'agg_bookings_destination_daily' AS model, * FROM agg_bookings_destination_daily
        UNION ALL BY NAME SELECT 'agg_bookings_supplier_monthly' AS model, * FROM agg_bookings_supplier_monthly
        UNION ALL BY NAME
        SELECT 'agg_bookings_tour_category_monthly' AS model, * FROM agg_bookings_tour_category_monthly
    )
    GROUP BY model
), fact AS (
    SELECT ifnull(sum(COLUMNS('^adds_(.*)')), 0)::BIGINT AS "\1" FROM booking_contributions
)
SELECT model, measure, aggregate_rows, aggregate_total, fact_total, aggregate_total = fact_total AS is_reconciled
FROM (UNPIVOT aggregates ON COLUMNS(* EXCLUDE (model, aggregate_rows)) INTO NAME measure VALUE aggregate_total)
JOIN (UNPIVOT fact ON COLUMNS(*) INTO NAME measure VALUE fact_total) USING (measure)
