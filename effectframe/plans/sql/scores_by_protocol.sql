WITH $stratified,
$models
SELECT model_id, method, 'original' AS protocol, rmse FROM models
UNION ALL
SELECT model_id, method, 'holdout', holdout_rmse FROM models
