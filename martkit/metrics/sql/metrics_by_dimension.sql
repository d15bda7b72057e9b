-- uses: booking_contributions
SELECT dimension, value, count(*) AS bookings_count,
       count(*) FILTER (adds_confirmed_bookings = 1) AS confirmed_bookings_count,
       count(*) FILTER (adds_cancelled_bookings = 1) AS cancelled_bookings_count,
       sum(COLUMNS('^adds_(.*_in_cents)'))::BIGINT AS "\1",
       sum(number_of_participants)::BIGINT AS total_participants, avg(adds_cancelled_bookings) AS cancellation_rate
FROM (SELECT * REPLACE (is_cancelled::VARCHAR AS is_cancelled) FROM booking_contributions)
UNPIVOT INCLUDE NULLS (value FOR dimension IN (booking_status, is_cancelled, currency_code, tour_category,
                                               destination_name, destination_country, destination_continent))
GROUP BY ALL
