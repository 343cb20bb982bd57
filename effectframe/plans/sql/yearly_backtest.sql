WITH $history,
cases AS (
    SELECT fit, 5 AS penalty, na_sales AS y, $levels[1:4] AS levels, year_of_release < fit AS is_train
    FROM history JOIN (SELECT DISTINCT year_of_release AS fit FROM history) ON year_of_release <= fit
),
$fitted
SELECT fit AS year_of_release, $sizes, $baseline_rmse AS baseline_rmse, $test_rmse AS model_rmse
FROM fitted
GROUP BY fit
HAVING n_train > 0
