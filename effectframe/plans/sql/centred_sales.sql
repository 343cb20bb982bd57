WITH $history
SELECT row_id, na_sales, na_sales - avg(na_sales) OVER () AS centred FROM history
