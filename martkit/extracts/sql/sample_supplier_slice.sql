-- uses: id_hashes
WITH roots AS (
    SELECT user_id FROM supplier_accounts JOIN id_hashes ON id = user_id WHERE h % 7 = 0
), sales AS (
    FROM bookings WHERE supplier_id IN (FROM roots)
), catalogue AS (
    FROM tours WHERE supplier_id IN (FROM roots) OR tour_id IN (SELECT tour_id FROM sales)
), judged(table_name, id, is_kept) AS (
    SELECT 'bookings', booking_id, supplier_id IN (FROM roots) FROM bookings
    UNION ALL SELECT 'tours', tour_id, tour_id IN (SELECT tour_id FROM catalogue) FROM tours
    UNION ALL SELECT 'supplier_accounts', user_id, user_id IN (FROM roots UNION SELECT supplier_id FROM catalogue)
              FROM supplier_accounts
    UNION ALL SELECT 'customers', customer_id, customer_id IN (SELECT customer_id FROM sales) FROM customers
    UNION ALL SELECT 'destinations', destination_id,
                     destination_id IN (SELECT destination_id FROM sales UNION SELECT destination_id FROM catalogue)
              FROM destinations
    UNION ALL SELECT 'booking_status_history', booking_id, booking_id IN (SELECT booking_id FROM sales)
              FROM booking_status_history
    UNION ALL SELECT 'reviews', review_id, activity_id IN (SELECT tour_id FROM catalogue) FROM reviews
)
SELECT table_name, count(*) AS source_rows, count(kept) AS kept_rows, count(DISTINCT kept) AS kept_ids,
       min(kept) AS min_id, max(kept) AS max_id
FROM (SELECT table_name, if(is_kept, id, NULL) AS kept FROM judged)
GROUP BY ALL
