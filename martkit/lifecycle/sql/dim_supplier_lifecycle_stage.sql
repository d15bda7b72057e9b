-- uses: dim_supplier_lifecycle_stage_history
SELECT supplier_id, lifecycle_stage, valid_from AS stage_start_date, days_in_stage, previous_stage,
       is_ever_activated, is_self_deactivated, is_tours_vanished
FROM dim_supplier_lifecycle_stage_history
WHERE is_current
