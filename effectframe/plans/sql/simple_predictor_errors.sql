WITH $history,
predictions AS (
    SELECT *, avg(na_sales) OVER () AS mean, global_sales - eu_sales - jp_sales - other_sales AS global_remainder
    FROM history
)
SELECT predictor, count(*) AS n_rows, count(*) - count(prediction) AS n_missing,
       if(n_missing = 0, sqrt(avg((na_sales - prediction) ** 2)), NULL) AS rmse,
       sqrt(avg((na_sales - prediction) ** 2)) AS rmse_present
FROM predictions UNPIVOT INCLUDE NULLS (prediction FOR predictor IN (mean, eu_sales, jp_sales, global_remainder))
GROUP BY predictor
