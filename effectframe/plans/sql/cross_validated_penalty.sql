WITH $history,
cases AS (
    SELECT fit, penalty_step, penalty, na_sales AS y, $levels[1:5] AS levels, (row_id % 5 + 5) % 5 != fit AS is_train
    FROM history, $penalty_grid, range(5) AS folds (fit)
),
$fitted
SELECT penalty_step, penalty, $test_rmse AS cv_rmse,
       row_number() OVER (ORDER BY round(cv_rmse, 12), penalty) = 1 AS is_best
FROM fitted
GROUP BY penalty_step, penalty
