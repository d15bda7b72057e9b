-- uses: id_hashes
SELECT ticket_id, booking_id, h % 2147483647 AS customer_id,
       ifnull(ticket_category, 'general_inquiry') AS ticket_category,
       ifnull(ticket_priority, 'medium') AS ticket_priority, ticket_status, created_at,
       if(ticket_status IN ('solved', 'closed'), resolved_at, NULL) AS resolved_at
FROM care_tickets JOIN id_hashes ON id = booking_id
WHERE booking_id IN (SELECT booking_id FROM bookings)
