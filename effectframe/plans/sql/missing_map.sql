WITH $train_cells
SELECT (row_id - (row_id % 100 + 100) % 100) // 100 AS row_block, column_name, count(*) AS n_rows,
       count(*) FILTER (is_missing) AS n_missing
FROM cells
GROUP BY ALL
