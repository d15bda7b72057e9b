-- uses: supplier_stage_daily, lifecycle_stages
SELECT day::DATE AS calendar_date, stage AS lifecycle_stage,
       count(*) FILTER (today = stage) AS supplier_count,
       count(*) FILTER (today = stage AND is_self_deactivated) AS self_deactivated_count,
       count(*) FILTER (today = stage AND yesterday IS DISTINCT FROM stage) AS entered_count,
       count(*) FILTER (today <> stage AND yesterday = stage) AS left_count
FROM generate_series(DATE '2024-01-01', DATE '2024-12-31', INTERVAL 1 DAY) AS calendar(day)
LEFT JOIN (
    SELECT calendar_date AS day, is_self_deactivated, lifecycle_stage AS today,
           lag(lifecycle_stage) OVER (PARTITION BY supplier_id ORDER BY calendar_date) AS yesterday
    FROM supplier_stage_daily
) USING (day), lifecycle_stages
GROUP BY ALL
