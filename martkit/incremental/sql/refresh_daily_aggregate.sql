-- uses: booking_contributions
SELECT checkout_date, sum(COLUMNS('^adds_((total|cancelled|gross|net)_bookings.*)'))::BIGINT AS "\1",
       min(arrival) AS first_load, max(arrival) AS last_load
FROM (SELECT *, CASE WHEN created_at >= '2025-02-01' THEN 2 WHEN created_at >= '2025-01-01' THEN 1 ELSE 0 END AS arrival
      FROM booking_contributions)
GROUP BY ALL
