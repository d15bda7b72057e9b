-- uses: agg_bookings_supplier_monthly, fct_reviews
WITH children AS (
    SELECT 'bookings' AS child, tour_id, customer_id, supplier_id, destination_id FROM bookings
    UNION ALL BY NAME SELECT 'agg_bookings_supplier_monthly' AS child, supplier_id FROM agg_bookings_supplier_monthly
    UNION ALL BY NAME SELECT 'fct_reviews' AS child, tour_id, supplier_id, destination_id FROM fct_reviews
), parents(column_name, missing_id) AS (
    SELECT 'tour_id', tour_id FROM tours
    UNION ALL SELECT 'customer_id', customer_id FROM customers
    UNION ALL SELECT 'supplier_id', supplier_id FROM suppliers
    UNION ALL SELECT 'destination_id', destination_id FROM destinations
)
SELECT child, column_name, missing_id, count(*) AS child_rows
FROM (UNPIVOT children ON COLUMNS('_id$') INTO NAME column_name VALUE missing_id)
ANTI JOIN parents USING (column_name, missing_id)
GROUP BY ALL
