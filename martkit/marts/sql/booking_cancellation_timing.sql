-- uses: stage_bookings, booking_milestones
SELECT booking_id, tour_id, customer_id, supplier_id, destination_id, booking_status, own.is_cancelled,
       number_of_participants, total_price_in_cents, currency_code, checkout_at, travel_at, created_at,
       reached.cancelled_at AS first_cancelled_at,
       (floor(epoch(first_cancelled_at)) - floor(epoch(created_at)))::BIGINT AS seconds_to_cancellation,
       (travel_at::DATE - first_cancelled_at::DATE)::INTEGER AS days_before_travel_cancelled
FROM stage_bookings own LEFT JOIN booking_milestones reached USING (booking_id)
