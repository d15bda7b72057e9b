-- uses: supplier_stage_daily, lifecycle_stages
WITH RECURSIVE moves AS (
    SELECT lag(lifecycle_stage) OVER (PARTITION BY supplier_id ORDER BY calendar_date) AS was,
           lifecycle_stage AS became
    FROM supplier_stage_daily
    WHERE calendar_date = last_day(calendar_date)
), chances AS (
    SELECT a.stage AS origin, b.stage AS goal,
           ifnull((SELECT avg((became = b.stage)::INTEGER) FROM moves WHERE was = a.stage),
                  (a.stage = b.stage)::INTEGER) AS chance
    FROM lifecycle_stages a, lifecycle_stages b
), months AS (
    SELECT 0 AS months_ahead, stage AS lifecycle_stage, count(supplier_id)::DOUBLE AS expected_suppliers
    FROM lifecycle_stages
    LEFT JOIN supplier_stage_daily ON lifecycle_stage = stage AND calendar_date = DATE '2024-12-31'
    GROUP BY stage
    UNION ALL
    SELECT months_ahead + 1, goal, sum(expected_suppliers * chance)
    FROM months JOIN chances ON origin = lifecycle_stage
    WHERE months_ahead < 12
    GROUP BY ALL
)
SELECT * FROM months
