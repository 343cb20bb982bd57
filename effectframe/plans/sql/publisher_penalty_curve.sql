WITH $holdout,
cases AS (
    SELECT 'holdout' AS fit, penalty_step, penalty, na_sales AS y, $levels AS levels, NOT is_test AS is_train
    FROM split, $penalty_grid
),
$fitted
SELECT penalty_step, penalty, $train_rmse AS train_rmse, $test_rmse AS test_rmse,
       test_rmse IS NOT NULL AND row_number() OVER (ORDER BY round(test_rmse, 12), penalty) = 1 AS is_best
FROM fitted
GROUP BY penalty_step, penalty
