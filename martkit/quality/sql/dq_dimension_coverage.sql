WITH used AS (
    SELECT unnest(['tours', 'customers', 'suppliers', 'destinations']) AS dimension,
           unnest([tour_id, customer_id, supplier_id, destination_id]) AS id, booking_id
    FROM bookings
), offered(dimension, id, entries) AS (
    SELECT 'tours', tour_id, count(*) FROM tours GROUP BY tour_id
    UNION ALL SELECT 'customers', customer_id, count(*) FROM customers GROUP BY customer_id
    UNION ALL SELECT 'suppliers', supplier_id, count(*) FROM suppliers GROUP BY supplier_id
    UNION ALL SELECT 'destinations', destination_id, count(*) FROM destinations GROUP BY destination_id
)
SELECT dimension, count(*) FILTER (id IS NULL) AS null_rows, count(booking_id) FILTER (entries > 0) AS matched_rows,
       count(id) FILTER (entries IS NULL) AS orphan_rows,
       matched_rows / nullif(matched_rows + orphan_rows, 0) AS coverage,
       count(DISTINCT id) FILTER (entries > 0) AS dimension_keys,
       count(DISTINCT id) FILTER (entries > 1) AS repeated_keys,
       count(*) FILTER (booking_id IS NULL) AS unused_keys
FROM used FULL JOIN offered USING (dimension, id)
GROUP BY dimension
