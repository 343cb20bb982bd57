WITH $holdout,
cases AS (SELECT 'holdout' AS fit, NOT is_test AS is_train, $standard_model FROM split),
$fitted,
turns AS (
    SELECT step, is_train, y - mean AS centred, centred - list_sum(effects[1:step]) AS after,
           (after + effects[step]) ** 2 - after ** 2 AS gain
    FROM fitted, generate_series(1, 5) AS steps (step)
)
SELECT $factors[step] AS factor, step::INT AS turn,
       sum(gain) FILTER (is_train) / nullif(sum(centred ** 2) FILTER (is_train), 0) AS train_share,
       sum(gain) FILTER (NOT is_train) / nullif(sum(centred ** 2) FILTER (NOT is_train), 0) AS test_share
FROM turns
GROUP BY step
