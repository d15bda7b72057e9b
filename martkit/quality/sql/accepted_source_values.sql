SELECT * FROM (VALUES
    ('bookings', 'booking_status', ['active', 'canceled', 'deleted', 'deleted_by_customer', 'deleted_by_daemon']),
    ('customers', 'signup_source', ['organic', 'paid', 'referral']),
    ('reviews', 'status', ['active', 'inactive'])
) AS lists(table_name, column_name, accepted)
