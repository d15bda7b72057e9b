SELECT row_number() OVER (ORDER BY booking_id, changed_at NULLS FIRST, booking_status NULLS FIRST,
                                   changed_by NULLS FIRST) AS record_number, *
FROM (SELECT booking_id, nullif(booking_status, '') AS booking_status, changed_at,
             nullif(changed_by, '') AS changed_by
      FROM booking_status_history)
