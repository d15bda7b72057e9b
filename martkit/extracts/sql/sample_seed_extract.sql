-- uses: id_hashes
WITH drawn AS (
    SELECT profile, id, h % a = 0 AS as_destination, h % b = 0 AS as_supplier, h % c = 0 AS as_tour,
           h % d = 0 AS as_booking
    FROM id_hashes, (VALUES ('standard', 30, 7, 27, 100), ('wide', 2, 2, 2, 2)) AS profiles(profile, a, b, c, d)
), places AS (
    SELECT profile, destination_id FROM destinations JOIN drawn ON id = destination_id AND as_destination
), mirror AS (
    SELECT DISTINCT profile, suppliers.*
    FROM suppliers JOIN drawn ON id = supplier_id AND as_supplier SEMI JOIN places USING (profile, destination_id)
), versions AS (
    FROM supplier_history JOIN (SELECT DISTINCT profile, supplier_id FROM mirror) USING (supplier_id)
), catalogue AS (
    FROM tours JOIN drawn ON id = tour_id AND as_tour SEMI JOIN versions USING (profile, supplier_id)
), sales AS (
    FROM bookings JOIN drawn ON id = booking_id AND as_booking SEMI JOIN catalogue USING (profile, tour_id)
), changes AS (
    FROM booking_status_history JOIN (SELECT profile, booking_id FROM sales) USING (booking_id)
), tickets AS (
    FROM care_tickets JOIN (SELECT DISTINCT profile, booking_id FROM changes) USING (booking_id)
)
SELECT *, count(*) AS row_count
FROM (
    SELECT profile, 'destinations' AS table_name, destination_id AS sampled_id FROM places
    UNION ALL SELECT profile, 'suppliers', supplier_id FROM mirror
    UNION ALL SELECT profile, 'supplier_history', supplier_id FROM versions
    UNION ALL SELECT profile, 'tours', tour_id FROM catalogue
    UNION ALL SELECT profile, 'bookings', booking_id FROM sales
    UNION ALL SELECT profile, 'booking_status_history', booking_id FROM changes
    UNION ALL SELECT profile, 'care_tickets', ticket_id FROM tickets
)
GROUP BY ALL
