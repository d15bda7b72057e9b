-- uses: booking_contributions
SELECT checkout_month, tour_category, sum(COLUMNS('^adds_(.*)'))::BIGINT AS "\1",
       mean(total_price_in_cents) AS avg_booking_value_in_cents, mean(adds_cancelled_bookings) AS cancellation_rate
FROM booking_contributions
GROUP BY ALL
