-- uses: fct_bookings
SELECT TIMESTAMPTZ '2025-03-01 00:00:00+00' AS snapshot_at, DATE '2025-03-01' AS snapshot_date,
       * EXCLUDE (is_cancelled, cancelled_at, tour_name, tour_category, tour_list_price_in_cents,
                  tour_duration_minutes, destination_city, destination_continent, checkout_date, travel_date)
FROM fct_bookings
WHERE booking_status = 'confirmed'
