WITH $staged
SELECT row_id, $numeric_columns, sales_rank FROM staged
