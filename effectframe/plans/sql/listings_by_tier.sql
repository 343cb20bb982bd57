WITH $loaded
SELECT row_number() OVER (ORDER BY sales_rank DESC NULLS LAST, row_id) AS sort_order, row_id, name, sales_rank
FROM loaded
