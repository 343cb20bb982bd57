WITH $loaded
SELECT row_id, na_sales,
       if(na_sales IS NULL, NULL, rank() OVER (ORDER BY na_sales DESC NULLS LAST)) AS place,
       nullif(count(na_sales) OVER (PARTITION BY na_sales), 0) AS n_tied
FROM loaded
