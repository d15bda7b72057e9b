-- uses: stage_bookings
SELECT booking_id,
       CASE WHEN count(own.booking_id) = 0 THEN 'no_booking'
            WHEN count(event.booking_id) = 0 THEN 'no_events'
            WHEN bool_or(is_cancelled IS TRUE) <> bool_or(event.booking_status IS NOT DISTINCT FROM 'cancelled')
            THEN if(bool_or(is_cancelled), 'cancelled_in_table_only', 'cancelled_in_log_only') END AS problem,
       any_value(own.booking_status) AS booking_status, count(event.booking_id) AS event_count,
       max(changed_at) AS last_changed_at
FROM stage_bookings own FULL JOIN booking_status_history event USING (booking_id)
GROUP BY booking_id
HAVING problem IS NOT NULL
