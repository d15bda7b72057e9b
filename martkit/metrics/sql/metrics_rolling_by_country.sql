-- uses: booking_contributions
WITH sales AS (
    SELECT destination_country, currency_code, checkout_date, ifnull(adds_net_bookings_in_cents, 0) AS net
    FROM booking_contributions
    WHERE checkout_date BETWEEN DATE '2020-01-01' AND DATE '2026-12-30'
), every_day AS (
    SELECT destination_country, currency_code,
           unnest(generate_series(min(checkout_date), max(checkout_date), INTERVAL 1 DAY))::DATE, 0
    FROM sales
    GROUP BY destination_country, currency_code
)
SELECT destination_country, currency_code, checkout_date, sum(net)::BIGINT AS net_bookings,
       sum(sum(net)) OVER (PARTITION BY destination_country, currency_code ORDER BY checkout_date
                           RANGE INTERVAL 27 DAYS PRECEDING)::BIGINT AS net_28_days,
       sum(sum(net)) OVER (PARTITION BY destination_country, currency_code, year(checkout_date)
                           ORDER BY checkout_date)::BIGINT AS net_year_to_date
FROM (FROM sales UNION ALL FROM every_day)
GROUP BY destination_country, currency_code, checkout_date
