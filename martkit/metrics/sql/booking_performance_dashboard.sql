-- uses: booking_contributions
WITH places AS (
    SELECT checkout_month, level, if(level = 'all', NULL, destination_continent) AS continent,
           if(level = 'country', destination_country, NULL) AS country, count(*) AS total_bookings,
           sum(ifnull(total_price_in_cents, 0))::BIGINT AS gross_in_cents,
           sum(ifnull(adds_net_bookings_in_cents, 0))::BIGINT AS net_in_cents,
           avg(adds_cancelled_bookings) AS cancellation_rate
    FROM (SELECT *, unnest(['country', 'continent', 'all']) AS level FROM booking_contributions)
    WHERE checkout_at IS NOT NULL
    GROUP BY ALL
)
SELECT now.* RENAME (continent AS destination_continent, country AS destination_country),
       now.net_in_cents - earlier.net_in_cents AS net_change_in_cents
FROM places now
LEFT JOIN places earlier
       ON earlier.checkout_month + INTERVAL 1 MONTH = now.checkout_month AND earlier.level = now.level
      AND earlier.continent IS NOT DISTINCT FROM now.continent AND earlier.country IS NOT DISTINCT FROM now.country
