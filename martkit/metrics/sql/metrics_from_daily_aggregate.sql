-- uses: booking_contributions
SELECT grain, date_trunc(grain, checkout_date)::DATE AS period_start, count(*) AS total_bookings,
       count(*) FILTER (NOT is_cancelled) AS confirmed_bookings,
       sum(total_price_in_cents)::BIGINT AS gross_in_cents, sum(adds_net_bookings_in_cents)::BIGINT AS net_in_cents
FROM (SELECT *, unnest(['week', 'month', 'quarter', 'year']) AS grain FROM booking_contributions)
GROUP BY ALL
