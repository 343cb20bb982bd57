WITH $holdout,
cases AS (SELECT sales_rank, 'holdout' AS fit, NOT is_test AS is_train, $standard_model FROM split),
$fitted
SELECT sales_rank, $predicted_tier AS predicted_rank, count(*) AS n_rows
FROM fitted
WHERE NOT is_train
GROUP BY ALL
