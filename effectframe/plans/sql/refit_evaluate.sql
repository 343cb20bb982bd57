WITH $holdout,
$models
SELECT n_factors, penalty, train_rmse, holdout_rmse, refit_rmse FROM models WHERE model_id >= 4
