-- Every value of every source as text, with its column and type.
SELECT table_name, column_name, cell[1] AS value, cell[2] AS type FROM (
    SELECT 'bookings' AS table_name, *
    FROM (SELECT [COLUMNS(*)::VARCHAR, typeof(COLUMNS(*))] AS "\0" FROM bookings)
    UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'booking_status_history' AS table_name, *
    FROM (SELECT [COLUMNS(*)::VARCHAR, typeof(COLUMNS(*))] AS "\0" FROM booking_status_history)
    UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'care_tickets' AS table_name, *
    FROM (SELECT [COLUMNS(*)::VARCHAR, typeof(COLUMNS(*))] AS "\0" FROM care_tickets)
    UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'customers' AS table_name, *
    FROM (SELECT [COLUMNS(*)::VARCHAR, typeof(COLUMNS(*))] AS "\0" FROM customers)
    UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'destinations' AS table_name, *
    FROM (SELECT [COLUMNS(*)::VARCHAR, typeof(COLUMNS(*))] AS "\0" FROM destinations)
    UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'tours' AS table_name, *
    FROM (SELECT [COLUMNS(*)::VARCHAR, typeof(COLUMNS(*))] AS "\0" FROM tours)
    UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'reviews' AS table_name, *
    FROM (SELECT [COLUMNS(*)::VARCHAR, typeof(COLUMNS(*))] AS "\0" FROM reviews)
    UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'tour_history' AS table_name, *
    FROM (SELECT [COLUMNS(*)::VARCHAR, typeof(COLUMNS(*))] AS "\0" FROM tour_history)
    UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'tour_option_bookable_history' AS table_name, *
    FROM (SELECT [COLUMNS(*)::VARCHAR, typeof(COLUMNS(*))] AS "\0" FROM tour_option_bookable_history)
    UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'supplier_accounts' AS table_name, *
    FROM (SELECT [COLUMNS(*)::VARCHAR, typeof(COLUMNS(*))] AS "\0" FROM supplier_accounts)
    UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'suppliers' AS table_name, *
    FROM (SELECT [COLUMNS(*)::VARCHAR, typeof(COLUMNS(*))] AS "\0" FROM suppliers)
    UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'supplier_history' AS table_name, *
    FROM (SELECT [COLUMNS(*)::VARCHAR, typeof(COLUMNS(*))] AS "\0" FROM supplier_history)
    UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
)
