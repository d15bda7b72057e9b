-- uses: booking_contributions
SELECT day::DATE AS travel_date, count(booking_id) AS booking_count,
       count(*) FILTER (is_cancelled) AS cancelled_bookings,
       sum(total_price_in_cents)::BIGINT AS gross_bookings, sum(adds_net_bookings_in_cents)::BIGINT AS net_bookings,
       avg(adds_cancelled_bookings) AS cancellation_rate
FROM generate_series(DATE '2020-01-01', DATE '2026-12-30', INTERVAL 1 DAY) AS spine(day)
LEFT JOIN booking_contributions sale ON sale.travel_date = day::DATE
GROUP BY day
