SELECT activity_id AS tour_id, list(review_id ORDER BY created_at NULLS FIRST, review_id)[3] AS review_id,
       list(review_date ORDER BY created_at NULLS FIRST, review_id)[3] AS activation_date, count(*) AS active_reviews
FROM reviews
WHERE status = 'active' AND activity_id IS NOT NULL
GROUP BY activity_id
HAVING count(*) >= 3
