SELECT booking_id, 'tour_id' AS column_name, 'not_null' AS rule, NULL::VARCHAR AS bad_value
FROM bookings WHERE tour_id IS NULL
UNION ALL SELECT booking_id, 'customer_id', 'not_null', NULL FROM bookings WHERE customer_id IS NULL
UNION ALL SELECT booking_id, 'checkout_at', 'not_null', NULL FROM bookings WHERE checkout_at IS NULL
UNION ALL SELECT booking_id, 'booking_status', 'accepted_values', booking_status FROM bookings
          WHERE booking_status NOT IN ('active', 'canceled', 'deleted', 'deleted_by_customer', 'deleted_by_daemon')
UNION ALL SELECT booking_id, 'commission_rate', 'between', commission_rate::VARCHAR FROM bookings
          WHERE commission_rate < 0 OR commission_rate > 1
