$history,
cases AS (SELECT *, 'all' AS fit, true AS is_train, 0 AS penalty, na_sales AS y, $levels[1:2] AS levels FROM history),
$fitted
