WITH $tuned,
cases AS (
    SELECT fit, 5 AS penalty, na_sales AS y, $levels[1:fit] AS levels, NOT is_test AS is_train
    FROM split, range(1, 6) AS prefixes (fit)
),
$fitted,
standard AS (SELECT fit AS n_factors, $test_rmse AS standard_rmse FROM fitted GROUP BY fit)
SELECT turn, $factors[turn] AS factor, penalty, $test_rmse AS tuned_rmse, standard_rmse
FROM tuned JOIN standard ON turn = n_factors
WHERE fit = 'holdout' AND is_best
GROUP BY turn, penalty, standard_rmse
