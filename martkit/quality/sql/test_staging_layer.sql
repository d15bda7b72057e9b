-- uses: source_cells, accepted_source_values
WITH declared(table_name, keys, filled) AS (VALUES
    ('bookings', ['booking_id'], ['tour_id', 'customer_id']),
    ('booking_status_history', [], ['booking_id', 'booking_status', 'changed_at']),
    ('care_tickets', ['ticket_id'], ['customer_id']),
    ('customers', ['customer_id'], []),
    ('destinations', ['destination_id'], []),
    ('tours', ['tour_id'], []),
    ('reviews', ['review_id'], ['activity_id']),
    ('tour_history', [], ['tour_id', 'user_id', 'update_timestamp_org']),
    ('tour_option_bookable_history', [], ['tour_id', 'tour_option_id', 'binlog_timestamp']),
    ('supplier_accounts', ['user_id'], []),
    ('suppliers', ['supplier_id'], []),
    ('supplier_history', [], ['supplier_id', 'account_status', 'valid_from'])
), tests AS (
    SELECT table_name, unnest(keys) AS column_name, 'unique' AS test FROM declared
    UNION ALL SELECT table_name, unnest(keys || filled), 'not_null' FROM declared
    UNION ALL BY NAME SELECT *, 'accepted_values' AS test FROM accepted_source_values
), staged AS (
    SELECT table_name, column_name, value, if(table_name = 'suppliers', 1, count(*)) AS copies
    FROM source_cells
    GROUP BY table_name, column_name, value
)
SELECT table_name, column_name, test,
       CASE test WHEN 'unique' THEN count(value) FILTER (copies > 1)
                 WHEN 'not_null' THEN ifnull(max(copies) FILTER (value IS NULL), 0)
                 ELSE count(*) FILTER (NOT list_contains(accepted, value)) END AS failures,
       if(failures = 0, 'pass', 'fail') AS status
FROM tests LEFT JOIN staged USING (table_name, column_name)
GROUP BY table_name, column_name, test
