-- uses: supplier_stage_daily
SELECT supplier_id, lifecycle_stage, min(calendar_date) AS valid_from, max(calendar_date) AS valid_to,
       lead(false, 1, true) OVER runs AS is_current, count(*)::INTEGER AS days_in_stage,
       bool_or(is_ever_activated) AS is_ever_activated, is_self_deactivated, is_tours_vanished,
       lag(lifecycle_stage) OVER runs AS previous_stage, row_number() OVER runs AS stage_run_id
FROM (
    SELECT *, calendar_date - row_number() OVER (
                  PARTITION BY supplier_id, lifecycle_stage, is_self_deactivated, is_tours_vanished
                  ORDER BY calendar_date)::INTEGER AS island
    FROM supplier_stage_daily
)
GROUP BY supplier_id, lifecycle_stage, is_self_deactivated, is_tours_vanished, island
WINDOW runs AS (PARTITION BY supplier_id ORDER BY min(calendar_date))
