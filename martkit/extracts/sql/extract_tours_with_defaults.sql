SELECT tour_id, ifnull(tour_name, 'Untitled') AS tour_name, supplier_id, destination_id,
       ifnull(tour_category, 'unknown') AS tour_category, ifnull(price_in_cents, 0) AS price_in_cents,
       ifnull(duration_minutes, 0) AS duration_minutes, company_name AS supplier_name,
       (is_active AND account_status = 'active') IS TRUE AS is_active,
       (SELECT min(binlog_timestamp) FROM tour_option_bookable_history log WHERE log.tour_id = tours.tour_id)
           AS first_option_at
FROM tours LEFT JOIN supplier_accounts ON user_id = supplier_id AND user_type = 'supplier'
