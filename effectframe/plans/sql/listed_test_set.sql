WITH $loaded
SELECT * EXCLUDE (sales_rank) FROM loaded SEMI JOIN holdout_rows USING (row_id)
