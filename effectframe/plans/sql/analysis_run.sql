WITH $ingested,
history AS (FROM staged WHERE na_sales IS NOT NULL),
$split_history,
$models
SELECT model_id, method, penalty, rmse, n_train, n_test,
       row_number() OVER (ORDER BY round(rmse, 12) NULLS LAST, model_id) = 1 AS is_best
FROM models
