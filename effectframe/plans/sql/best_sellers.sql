WITH $loaded
SELECT row_id, name, platform, year_of_release, na_sales, rank() OVER (ORDER BY na_sales DESC) AS place
FROM loaded
WHERE na_sales IS NOT NULL
QUALIFY place <= 10
