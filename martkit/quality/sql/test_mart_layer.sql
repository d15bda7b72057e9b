-- uses: mart_cells, lifecycle_stages
WITH declared(model, keys, filled) AS (VALUES
    ('fct_bookings', ['booking_id'], ['checkout_date']),
    ('fct_bookings_snapshot', [], ['snapshot_at', 'snapshot_date', 'booking_id']),
    ('fct_bookings_accumulating_snapshot', ['booking_id'], []),
    ('fct_reviews', ['review_id'], ['review_date']),
    ('agg_bookings_checkout_daily', ['checkout_date'], []),
    ('agg_bookings_destination_daily', [], ['checkout_date', 'destination_id']),
    ('agg_bookings_supplier_monthly', [], ['checkout_month', 'supplier_id']),
    ('agg_bookings_tour_category_monthly', [], ['checkout_month', 'tour_category']),
    ('dim_care_tickets', ['ticket_id'], ['customer_id']),
    ('dim_customers', ['customer_id'], []),
    ('dim_destinations', ['destination_id'], ['destination_name']),
    ('dim_tours', ['tour_id'], ['tour_name']),
    ('dim_suppliers_history', ['supplier_version_id'], ['supplier_id']),
    ('dim_tour_lifecycle_stage_history', [], ['tour_id', 'supplier_id', 'valid_from', 'valid_to', 'lifecycle_stage']),
    ('dim_tour_lifecycle_stage', ['tour_id'], ['supplier_id', 'lifecycle_stage']),
    ('dim_supplier_lifecycle_stage_history', [], ['supplier_id', 'valid_from', 'valid_to', 'lifecycle_stage']),
    ('dim_supplier_lifecycle_stage', ['supplier_id'], ['lifecycle_stage'])
), lists(model, column_name, accepted) AS (VALUES
    ('dim_tour_lifecycle_stage_history', 'lifecycle_stage', (SELECT list(stage) FROM lifecycle_stages)),
    ('dim_supplier_lifecycle_stage_history', 'lifecycle_stage', (SELECT list(stage) FROM lifecycle_stages)),
    ('fct_bookings_accumulating_snapshot', 'current_lifecycle_stage',
     ['pending', 'confirmed', 'cancellation_requested', 'cancelled', 'unknown']),
    ('dim_customers', 'signup_source', ['organic', 'paid', 'referral']),
    ('fct_reviews', 'review_status', ['active', 'inactive'])
), tests AS (
    SELECT model, unnest(keys) AS column_name, 'unique' AS test FROM declared
    UNION ALL SELECT model, unnest(keys || filled), 'not_null' FROM declared
    UNION ALL SELECT 'agg_bookings_checkout_daily', 'cancellation_rate', 'between'
    UNION ALL BY NAME SELECT *, 'accepted_values' AS test FROM lists
)
SELECT model, column_name, test,
       CASE test WHEN 'unique' THEN count(value) FILTER (copies > 1)
                 WHEN 'not_null' THEN ifnull(max(copies) FILTER (value IS NULL), 0)
                 WHEN 'between' THEN ifnull(sum(copies) FILTER (try_cast(value AS DOUBLE) NOT BETWEEN 0 AND 1), 0)
                 ELSE count(*) FILTER (NOT list_contains(accepted, value)) END::BIGINT AS failures,
       if(failures = 0, 'pass', 'fail') AS status
FROM tests LEFT JOIN (SELECT *, count(*) AS copies FROM mart_cells GROUP BY ALL) USING (model, column_name)
GROUP BY model, column_name, test
