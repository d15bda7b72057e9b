-- uses: dim_tour_lifecycle_stage_history
SELECT tour_id, supplier_id, lifecycle_stage, valid_from AS stage_start_date, days_in_stage, previous_stage,
       is_ever_activated, activation_date
FROM dim_tour_lifecycle_stage_history
WHERE is_current
