SELECT created_at::DATE AS review_day, status AS review_status, status = 'active' AS is_active,
       count(*) AS reviews_count, count(*) FILTER (status = 'active') AS active_reviews_count
FROM reviews
GROUP BY ALL
