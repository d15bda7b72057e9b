-- uses: booking_contributions, dim_tour_lifecycle_stage_history
SELECT checkout_month, lifecycle_stage, count(*) AS total_bookings,
       count(*) FILTER (is_cancelled) AS cancelled_bookings, count(DISTINCT sale.tour_id) AS tour_count,
       sum(ifnull(adds_net_bookings_in_cents, 0))::BIGINT AS net_in_cents
FROM booking_contributions sale
LEFT JOIN dim_tour_lifecycle_stage_history run
       ON run.tour_id = sale.tour_id AND run.supplier_id = sale.supplier_id
      AND checkout_date BETWEEN valid_from AND valid_to
GROUP BY ALL
