SELECT *, booking_status IN ('canceled', 'deleted', 'deleted_by_customer', 'deleted_by_daemon') AS is_cancelled
FROM bookings
