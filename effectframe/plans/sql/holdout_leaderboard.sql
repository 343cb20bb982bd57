WITH $stratified,
$models
SELECT model_id, n_factors, penalty, holdout_rmse AS rmse FROM models
