-- uses: registered_suppliers, supplier_deactivation_windows, dim_tour_lifecycle_stage_history
WITH days AS (
    SELECT supplier_id, unnest(generate_series(greatest(registered_on, DATE '2024-01-01'), DATE '2024-12-31',
                                               INTERVAL 1 DAY))::DATE AS calendar_date
    FROM registered_suppliers
), judged AS (
    SELECT calendar_date, days.supplier_id, count(deactivated_from) > 0 AS away,
           if(away, '05. Churned', arg_min(lifecycle_stage, list_position(
               ['03. Activated', '02. Pre-Activated', '04. Dormant', '05. Churned'], lifecycle_stage))) AS earned,
           bool_or(is_ever_activated) AS activated
    FROM days
    LEFT JOIN dim_tour_lifecycle_stage_history run
           ON run.supplier_id = days.supplier_id AND calendar_date BETWEEN valid_from AND valid_to
    LEFT JOIN supplier_deactivation_windows gap
           ON gap.supplier_id = days.supplier_id AND calendar_date BETWEEN deactivated_from AND deactivated_to - 1
    GROUP BY calendar_date, days.supplier_id
)
SELECT calendar_date, supplier_id,
       ifnull(earned, if(count(earned) OVER so_far = 0, '01. Created', '05. Churned')) AS lifecycle_stage,
       bool_or(activated IS TRUE) OVER so_far AS is_ever_activated,
       away AS is_self_deactivated,
       earned IS NULL AND count(earned) OVER so_far > 0 AS is_tours_vanished
FROM judged
WINDOW so_far AS (PARTITION BY supplier_id ORDER BY calendar_date)
