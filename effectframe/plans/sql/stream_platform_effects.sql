WITH $scrapes,
counted AS (
    SELECT *, avg(na_sales) OVER () AS mean_sales
    FROM (FROM scrapes QUALIFY $is_latest) WHERE na_sales IS NOT NULL
)
SELECT platform, count(*) AS n_rows, mean_sales, sum(na_sales - mean_sales) / (n_rows + 5) AS effect
FROM counted
GROUP BY platform, mean_sales
