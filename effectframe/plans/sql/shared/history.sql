$staged,
history AS (FROM staged WHERE na_sales IS NOT NULL)
