-- uses: source_cells
SELECT table_name, column_name, count(*) AS row_count, count(*) - count(value) AS null_count,
       count(DISTINCT value) AS distinct_count, count(DISTINCT value) FILTER (copies > 1) AS repeated_values,
       max(copies) AS max_rows_per_value, count(DISTINCT value) = count(*) AS is_candidate_key
FROM (SELECT *, count(value) OVER (PARTITION BY table_name, column_name, value) AS copies
      FROM source_cells
      WHERE ends_with(column_name, '_id'))
GROUP BY ALL
