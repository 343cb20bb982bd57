$history,
cases AS (SELECT *, 'all' AS fit, true AS is_train, $standard_model FROM history),
$fitted
