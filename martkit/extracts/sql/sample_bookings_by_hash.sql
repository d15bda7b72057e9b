-- uses: id_hashes
SELECT booking_id, tour_id, supplier_id, booking_status, total_price_in_cents, checkout_at
FROM bookings JOIN id_hashes ON id = booking_id
WHERE h % 100 = 0
