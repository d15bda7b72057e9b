-- uses: source_cells
SELECT table_name, column_name, value, count(*) AS row_count,
       count(*) / sum(count(*)) OVER (PARTITION BY table_name, column_name) AS share
FROM source_cells
WHERE regexp_matches(column_name, 'status|type|category|priority|level|tier')
  AND NOT regexp_matches(column_name, '_(id|at|date)$')
GROUP BY table_name, column_name, value
