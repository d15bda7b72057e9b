SELECT DISTINCT booking_id, booking_status, changed_at, changed_by, changed_at::DATE AS event_date
FROM booking_status_history
WHERE changed_at IS NOT NULL AND booking_status IN ('pending', 'confirmed', 'cancellation_requested', 'cancelled')
