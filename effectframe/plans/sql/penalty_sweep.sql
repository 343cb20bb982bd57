WITH $stratified,
$models
SELECT n_factors, penalty_step, penalty, train_rmse AS rmse,
       row_number() OVER (PARTITION BY n_factors ORDER BY round(rmse, 12), penalty) = 1 AS is_best
FROM curves
WHERE fit = 'holdout' AND n_factors > 0
