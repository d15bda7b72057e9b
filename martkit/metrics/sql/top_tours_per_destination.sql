-- uses: fct_bookings
SELECT destination_id,
       rank() OVER (PARTITION BY destination_id ORDER BY net_in_cents DESC, tour_id)::INTEGER AS tour_rank,
       tour_id, tour_name, confirmed_bookings, net_in_cents,
       net_in_cents / nullif(sum(net_in_cents) OVER (PARTITION BY destination_id), 0) AS share_of_destination
FROM (
    SELECT destination_id, tour_id, tour_name, count(*) AS confirmed_bookings,
           sum(ifnull(total_price_in_cents, 0))::BIGINT AS net_in_cents
    FROM fct_bookings
    WHERE NOT is_cancelled AND tour_id IS NOT NULL AND destination_id IS NOT NULL
    GROUP BY ALL
)
QUALIFY tour_rank <= 3
