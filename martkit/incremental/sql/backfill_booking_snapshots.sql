SELECT snapshot_date, booking_id, supplier_id, destination_id, number_of_participants, total_price_in_cents,
       (snapshot_date - checkout_at::DATE)::INTEGER AS days_since_checkout,
       (travel_at::DATE - snapshot_date)::INTEGER AS days_to_travel
FROM (SELECT last_day(make_date(2024, month, 1)) AS snapshot_date FROM range(1, 13) AS months(month))
JOIN bookings ON checkout_at::DATE <= snapshot_date AND travel_at::DATE > snapshot_date
WHERE (cancelled_at::DATE <= snapshot_date) IS NOT TRUE
