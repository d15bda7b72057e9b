SELECT DISTINCT ON (tour_option_id) tour_option_id, tour_id, binlog_timestamp AS state_since,
       (bookable_status AND [supplier_status, tour_status, tour_option_status] = ['active', 'active', 'active'])
           IS TRUE AS is_bookable,
       max(binlog_timestamp) FILTER (is_bookable) OVER (PARTITION BY tour_option_id) AS last_bookable_at
FROM tour_option_bookable_history
ORDER BY state_since DESC, is_bookable DESC, tour_id DESC
