-- uses: booking_milestones
SELECT booking_id, tour_id, customer_id, supplier_id, destination_id, number_of_participants,
       total_price_in_cents, currency_code, reached.* EXCLUDE (booking_id),
       coalesce(if(reached.is_cancelled, 'cancelled', NULL),
                if(cancellation_requested_at IS NULL, NULL, 'cancellation_requested'),
                if(is_confirmed, 'confirmed', NULL),
                if(pending_at IS NULL, 'unknown', 'pending')) AS current_lifecycle_stage
FROM bookings LEFT JOIN booking_milestones reached USING (booking_id)
