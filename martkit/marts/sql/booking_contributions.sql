-- What each booking adds to each measure.
-- uses: fct_bookings
SELECT *, date_trunc('month', checkout_date)::DATE AS checkout_month,
       1 AS adds_total_bookings,
       (is_cancelled IS FALSE)::INTEGER AS adds_confirmed_bookings,
       (is_cancelled IS TRUE)::INTEGER AS adds_cancelled_bookings,
       number_of_participants AS adds_total_participants,
       total_price_in_cents AS adds_gross_bookings_in_cents,
       if(is_cancelled IS FALSE, total_price_in_cents, 0) AS adds_net_bookings_in_cents,
       commission_in_cents AS adds_total_commission_in_cents
FROM fct_bookings
