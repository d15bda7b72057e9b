-- uses: source_cells
SELECT table_name, column_name, count(*) AS row_count, count(*) - count(nullif(value, '')) AS null_count,
       count(DISTINCT nullif(value, '')) AS distinct_count,
       sum(ifnull(length(value), 0)) FILTER (type = 'VARCHAR')::BIGINT AS total_chars
FROM source_cells
GROUP BY ALL
