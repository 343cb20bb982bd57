WITH $stratified,
$models
SELECT model_id, method, penalty, rmse FROM models WHERE model_id = 1
