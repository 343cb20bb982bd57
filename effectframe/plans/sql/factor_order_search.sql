WITH $history,
positions AS (FROM generate_series(1, 5) AS positions (p)),
orders AS (
    SELECT [a.p, b.p, c.p, d.p, e.p] AS used
    FROM positions a, positions b, positions c, positions d, positions e
    WHERE list_unique(used) = 5
),
cases AS (
    SELECT array_to_string(list_select($factors, used), ',') AS fit, 5 AS penalty, na_sales AS y,
           list_select($levels, used) AS levels, true AS is_train
    FROM history, orders
),
$fitted
SELECT fit AS factor_order, $train_rmse AS rmse, row_number() OVER (ORDER BY round(rmse, 12), fit) = 1 AS is_best
FROM fitted
GROUP BY fit
