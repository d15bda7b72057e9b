SELECT booking_id, sale.tour_id, supplier_id, checkout_at,
       CASE WHEN user_id IS NULL THEN 'no_history' WHEN is_online IS NOT TRUE THEN 'offline'
            WHEN user_id <> supplier_id THEN 'other_owner' END AS problem,
       update_timestamp_org AS state_since, user_id AS owner_id
FROM (FROM bookings WHERE tour_id IS NOT NULL AND checkout_at IS NOT NULL) sale
ASOF LEFT JOIN (
    SELECT DISTINCT ON (tour_id, update_timestamp_org) *
    FROM tour_history
    ORDER BY user_id DESC, is_online DESC NULLS LAST
) state ON state.tour_id = sale.tour_id AND checkout_at >= update_timestamp_org
WHERE problem IS NOT NULL
