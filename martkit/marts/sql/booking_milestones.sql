SELECT booking_id,
       min(changed_at) FILTER (booking_status = 'pending') AS pending_at,
       min(changed_at) FILTER (booking_status = 'confirmed') AS confirmed_at,
       min(changed_at) FILTER (booking_status = 'cancellation_requested') AS cancellation_requested_at,
       min(changed_at) FILTER (booking_status = 'cancelled') AS cancelled_at,
       max(changed_by) FILTER (booking_status = 'cancelled') AS cancelled_by,
       count(changed_at) FILTER (booking_status = 'confirmed') > 0 AS is_confirmed,
       count(changed_at) FILTER (booking_status = 'cancelled') > 0 AS is_cancelled,
       (floor(epoch(confirmed_at)) - floor(epoch(pending_at)))::BIGINT AS seconds_pending_to_confirmed,
       (floor(epoch(cancelled_at)) - floor(epoch(cancellation_requested_at)))::BIGINT
           AS seconds_request_to_cancellation
FROM booking_status_history
GROUP BY booking_id
