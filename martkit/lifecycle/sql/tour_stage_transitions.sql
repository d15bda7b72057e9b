-- uses: dim_tour_lifecycle_stage_history
SELECT date_trunc('month', entered.valid_from)::DATE AS move_month,
       ended.lifecycle_stage AS from_stage, entered.lifecycle_stage AS to_stage,
       count(*) AS move_count, count(DISTINCT tour_id) AS tour_count, avg(ended.days_in_stage) AS avg_days_before
FROM dim_tour_lifecycle_stage_history entered
JOIN dim_tour_lifecycle_stage_history ended USING (tour_id, supplier_id)
WHERE entered.stage_run_id = ended.stage_run_id + 1
GROUP BY ALL
