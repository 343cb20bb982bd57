WITH $staged,
cases AS (
    SELECT fit, penalty, y, $levels[1:5] AS levels, row_id NOT IN (SELECT row_id FROM holdout_rows) AS is_train
    FROM (FROM staged UNPIVOT (y FOR fit IN ($sales_columns))), $penalty_grid
),
$fitted
SELECT fit AS target, $sizes, penalty, $baseline_rmse AS baseline_rmse, $test_rmse AS model_rmse
FROM fitted
GROUP BY fit, penalty
QUALIFY row_number() OVER (PARTITION BY fit ORDER BY round($train_rmse, 12), penalty) = 1
