WITH $stratified,
$models
SELECT model_id, method, $caption AS caption FROM models
