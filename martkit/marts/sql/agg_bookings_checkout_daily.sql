-- uses: booking_contributions
SELECT checkout_date, sum(COLUMNS('^adds_(.*)'))::BIGINT AS "\1", avg(adds_cancelled_bookings) AS cancellation_rate
FROM booking_contributions
GROUP BY ALL
