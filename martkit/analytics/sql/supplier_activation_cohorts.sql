-- uses: registered_suppliers
SELECT date_trunc('month', registered_on)::DATE AS cohort_month, count(*) AS supplier_count,
       count(online) AS online_count, count(booked) AS booked_count,
       median(online::DATE - registered_on) AS median_days_to_online,
       median(booked::DATE - registered_on) AS median_days_to_booking
FROM (
    SELECT registered_on,
           (SELECT min(update_timestamp_org) FROM tour_history WHERE user_id = s.supplier_id AND is_online) AS online,
           (SELECT min(checkout_at) FROM bookings WHERE bookings.supplier_id = s.supplier_id) AS booked
    FROM registered_suppliers s
)
GROUP BY ALL
