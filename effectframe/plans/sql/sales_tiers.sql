WITH $loaded
SELECT row_id, na_sales, sales_rank FROM loaded
