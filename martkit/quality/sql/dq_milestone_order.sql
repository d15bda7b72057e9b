WITH reached AS (
    SELECT booking_id, booking_status AS milestone, min(changed_at) AS reached_at,
           list_position(['pending', 'confirmed', 'cancellation_requested', 'cancelled'], booking_status) AS place
    FROM booking_status_history
    WHERE booking_id IN (SELECT booking_id FROM bookings)
    GROUP BY booking_id, booking_status
)
SELECT booking_id, earlier.milestone AS earlier_milestone, later.milestone AS later_milestone,
       earlier.reached_at AS earlier_at, later.reached_at AS later_at
FROM reached earlier JOIN reached later USING (booking_id)
WHERE earlier.place < later.place AND earlier.reached_at > later.reached_at
