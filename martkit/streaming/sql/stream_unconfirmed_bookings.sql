-- uses: booking_milestones
SELECT booking_id, supplier_id, pending_at, pending_at + INTERVAL 24 HOURS AS deadline_at,
       least(confirmed_at, reached.cancelled_at) AS decided_at
FROM booking_milestones reached LEFT JOIN bookings USING (booking_id)
WHERE deadline_at < (SELECT max(changed_at) FROM booking_status_history)
  AND (decided_at IS NULL OR decided_at > deadline_at)
