SELECT review_id, activity_id AS tour_id, status AS review_status, status = 'active' AS is_active,
       reviews.created_at, review_date, tour_name, supplier_id, destination_id
FROM reviews LEFT JOIN tours ON tours.tour_id = activity_id
