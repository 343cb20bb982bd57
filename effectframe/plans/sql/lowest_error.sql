WITH $stratified,
$models
SELECT min(rmse) AS rmse FROM models
