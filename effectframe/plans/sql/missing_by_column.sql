WITH $train_cells
SELECT column_name, count(*) AS n_rows, count(*) FILTER (is_missing) AS n_missing, n_missing / n_rows AS share_missing,
       (row_number() OVER (ORDER BY n_missing DESC, column_no))::INT AS sort_order
FROM cells
GROUP BY column_name, column_no
