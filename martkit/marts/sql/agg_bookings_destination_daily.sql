-- uses: booking_contributions
SELECT checkout_date, destination_id, destination_name, destination_country, destination_continent,
       sum(COLUMNS('^adds_(.*)'))::BIGINT AS "\1"
FROM booking_contributions
GROUP BY ALL
