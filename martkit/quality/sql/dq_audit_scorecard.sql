-- uses: source_cells, accepted_source_values
WITH ids(table_name, id_column) AS (VALUES
    ('bookings', 'booking_id'), ('booking_status_history', 'booking_id'), ('care_tickets', 'ticket_id'),
    ('customers', 'customer_id'), ('destinations', 'destination_id'), ('tours', 'tour_id'), ('reviews', 'review_id'),
    ('tour_history', 'tour_id'), ('tour_option_bookable_history', 'tour_id'), ('supplier_accounts', 'user_id'),
    ('suppliers', 'supplier_id'), ('supplier_history', 'supplier_id')
), counted AS (
    SELECT table_name,
           count(*) FILTER (column_name = id_column AND value IS NULL) AS key_not_null,
           if(ends_with(table_name, '_history') OR table_name = 'suppliers', NULL,
              count(*) FILTER (column_name = id_column AND copies > 1)) AS key_unique,
           if(table_name IN ('bookings', 'customers', 'reviews'),
              count(*) FILTER (NOT list_contains(accepted, value)), NULL) AS accepted_values,
           if(table_name IN ('bookings', 'reviews', 'tour_history', 'tour_option_bookable_history'),
              count(value) FILTER (column_name IN ('tour_id', 'activity_id') AND tour_id IS NULL), NULL) AS known_tour
    FROM ids
    LEFT JOIN (SELECT *, count(value) OVER (PARTITION BY table_name, column_name, value) AS copies FROM source_cells)
        USING (table_name)
    LEFT JOIN accepted_source_values USING (table_name, column_name)
    LEFT JOIN tours ON tour_id::VARCHAR = value
    GROUP BY table_name
)
SELECT table_name, rule,
       CASE WHEN table_name || '.' || rule IN ('suppliers.key_unique', 'tours.accepted_values') THEN 'SUPPRESSED'
            WHEN failing_rows = 0 THEN 'PASS' WHEN failing_rows > 0 THEN 'DEVIATES' ELSE 'NA' END AS status,
       failing_rows, count(*) FILTER (failing_rows = 0) OVER () / count(failing_rows) OVER () AS pass_rate
FROM counted UNPIVOT INCLUDE NULLS (failing_rows FOR rule IN (key_not_null, key_unique, accepted_values, known_tour))
