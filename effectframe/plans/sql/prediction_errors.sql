WITH $history_fit
SELECT row_id, na_sales, prediction, na_sales - prediction AS residual, residual ** 2 AS squared_error FROM fitted
