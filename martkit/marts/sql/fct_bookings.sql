-- uses: stage_bookings
SELECT booking_id, tour_id, customer_id, supplier_id, destination_id, booking_status, is_cancelled,
       number_of_participants, total_price_in_cents, currency_code, commission_rate,
       (total_price_in_cents * basis_points // 10000)::BIGINT AS commission_in_cents,
       (total_price_in_cents * (10000 - basis_points) // 10000)::BIGINT AS supplier_payout_in_cents,
       checkout_at, travel_at, created_at, cancelled_at,
       tour.* EXCLUDE (tour_id), place.* EXCLUDE (destination_id),
       checkout_at::DATE AS checkout_date, travel_at::DATE AS travel_date
FROM (SELECT *, (commission_rate * 10000)::HUGEINT AS basis_points FROM stage_bookings)
LEFT JOIN (SELECT tour_id, tour_name, tour_category, price_in_cents AS tour_list_price_in_cents,
                  duration_minutes AS tour_duration_minutes FROM tours) tour USING (tour_id)
LEFT JOIN (SELECT COLUMNS('^destination_') FROM destinations) place USING (destination_id)
