WITH $stratified,
$models
SELECT model_id, method, penalty, rmse FROM models ORDER BY model_id LIMIT 3
