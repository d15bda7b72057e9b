-- uses: online_days_by_variant
WITH third_reviews AS (
    SELECT activity_id AS tour_id, list(review_date ORDER BY created_at NULLS FIRST, review_id)[3] AS activation_date
    FROM reviews
    WHERE status = 'active'
    GROUP BY ALL
), days AS (
    SELECT *, calendar_date - max(calendar_date) FILTER (is_online)
                  OVER (PARTITION BY variant, tour_id ORDER BY calendar_date, supplier_id) AS idle,
           CASE WHEN idle < 90 THEN if(calendar_date >= activation_date, '03. Activated', '02. Pre-Activated')
                WHEN idle < 365 THEN '04. Dormant'
                ELSE if(idle IS NULL, '01. Created', '05. Churned') END AS lifecycle_stage
    FROM online_days_by_variant LEFT JOIN third_reviews USING (tour_id)
), islands AS (
    SELECT *, row_number() OVER (PARTITION BY variant, tour_id, supplier_id ORDER BY calendar_date)
            - row_number() OVER (PARTITION BY variant, tour_id, supplier_id, lifecycle_stage ORDER BY calendar_date)
              AS island
    FROM days
)
SELECT variant, tour_id, supplier_id, lifecycle_stage,
       min(calendar_date) AS valid_from, max(calendar_date) AS valid_to,
       rank() OVER (PARTITION BY variant, tour_id ORDER BY valid_to DESC) = 1 AS is_current,
       (valid_to - valid_from + 1)::INTEGER AS days_in_stage,
       (valid_to >= activation_date) IS TRUE AS is_ever_activated, activation_date,
       lag(lifecycle_stage) OVER runs AS previous_stage, row_number() OVER runs AS stage_run_id
FROM islands
GROUP BY variant, tour_id, supplier_id, lifecycle_stage, island, activation_date
WINDOW runs AS (PARTITION BY variant, tour_id, supplier_id ORDER BY min(calendar_date))
