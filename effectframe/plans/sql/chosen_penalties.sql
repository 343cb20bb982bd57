WITH $stratified,
$models
SELECT n_factors, penalty, train_rmse AS rmse FROM models WHERE model_id >= 4
