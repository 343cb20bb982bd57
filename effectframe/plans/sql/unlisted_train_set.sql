WITH $loaded
SELECT * EXCLUDE (sales_rank) FROM loaded ANTI JOIN holdout_rows USING (row_id)
