-- uses: booking_contributions, fct_reviews
SELECT supplier_id, metric_month, count(booking_id) AS booking_count,
       count(*) FILTER (is_cancelled) AS cancelled_bookings,
       sum(ifnull(adds_net_bookings_in_cents, 0))::BIGINT AS net_bookings,
       avg(adds_cancelled_bookings) AS cancellation_rate,
       count(review_id) AS reviews_count, count(*) FILTER (is_active) AS active_reviews_count
FROM (SELECT *, checkout_month AS metric_month FROM booking_contributions
      UNION ALL BY NAME
      SELECT *, date_trunc('month', created_at)::DATE AS metric_month FROM fct_reviews)
WHERE supplier_id IS NOT NULL AND metric_month IS NOT NULL
GROUP BY ALL
