WITH $stratified,
$models
SELECT model_id, method, rmse, $caption AS caption
FROM models
WHERE rmse IS NOT NULL
ORDER BY round(rmse, 12), model_id
LIMIT 1
