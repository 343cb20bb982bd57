WITH $history_fit
SELECT row_id, genre, if(residual > 0, 'over', 'under') AS side,
       (row_number() OVER (PARTITION BY genre, side ORDER BY round(abs(residual), 9) DESC, row_id))::INT AS place,
       name, na_sales, residual
FROM (SELECT *, na_sales - prediction AS residual FROM fitted)
WHERE abs(residual) > 1e-9
QUALIFY place <= 10
