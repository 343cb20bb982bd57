WITH $holdout,
cases AS (SELECT sales_rank, 'holdout' AS fit, NOT is_test AS is_train, $standard_model FROM split),
$fitted
SELECT sales_rank, count(*) AS n_rows, avg(y) AS mean_actual, avg(prediction) AS mean_prediction, $test_rmse AS rmse,
       sum((y - prediction) ** 2) / nullif(sum(sum((y - prediction) ** 2)) OVER (), 0) AS error_share
FROM fitted
WHERE NOT is_train
GROUP BY sales_rank
