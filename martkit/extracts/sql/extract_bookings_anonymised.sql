-- uses: id_hashes
SELECT booking_id, tour_id, ifnull(h % 2147483647, 42) AS customer_id, bookings.supplier_id, tours.destination_id,
       booking_status, number_of_participants, total_price_in_cents, commission_rate, checkout_at, travel_at,
       cancelled_at
FROM bookings JOIN tours USING (tour_id) LEFT JOIN id_hashes ON id = bookings.customer_id
