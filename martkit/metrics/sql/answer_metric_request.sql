-- The standing requests.
-- uses: booking_contributions
SELECT 'euro_bookings' AS request, checkout_month AS metric_time, destination_continent, tour_category,
       count(*) AS booking_count, count(*) FILTER (is_cancelled) AS cancelled_bookings,
       sum(total_price_in_cents)::BIGINT AS gross_bookings, sum(adds_net_bookings_in_cents)::BIGINT AS net_bookings,
       avg(adds_cancelled_bookings) AS cancellation_rate
FROM booking_contributions
WHERE currency_code = 'EUR'
GROUP BY ALL
UNION ALL BY NAME
SELECT 'weekly_volume' AS request, date_trunc('week', time)::DATE AS metric_time,
       nullif(count(*) FILTER (is_booking), 0) AS daily_total_bookings,
       count(*) FILTER (NOT is_booking) AS reviews_count
FROM (SELECT checkout_at AS time, true AS is_booking FROM bookings UNION ALL SELECT created_at, false FROM reviews)
GROUP BY ALL
UNION ALL BY NAME
SELECT 'review_moderation' AS request, date_trunc('quarter', created_at)::DATE AS metric_time,
       status AS review_status, count(*) AS reviews_count
FROM reviews
GROUP BY ALL
