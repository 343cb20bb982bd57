WITH $holdout,
trials AS (
    SELECT position, unnest(['alone', 'without', 'full']) AS role,
           unnest([[position], [other FOR other IN [1, 2, 3, 4, 5] IF other != position], [1, 2, 3, 4, 5]]) AS used
    FROM generate_series(1, 5) AS positions (position)
),
cases AS (
    SELECT position, role, role || position AS fit, 5 AS penalty, na_sales AS y, list_select($levels, used) AS levels,
           NOT is_test AS is_train
    FROM split, trials
),
$fitted
SELECT $factors[position] AS factor, max(rmse) FILTER (role = 'alone') AS rmse_alone,
       max(rmse) FILTER (role = 'without') AS rmse_without, max(rmse) FILTER (role = 'full') AS rmse_full
FROM (SELECT position, role, $test_rmse AS rmse FROM fitted GROUP BY ALL)
GROUP BY position
