$holdout,
doubling AS (SELECT if(range = 0, 0, 2 ** (range - 1)) AS penalty FROM range(18)),
folded AS (
    SELECT fold::VARCHAR AS fit, na_sales AS y, $levels AS levels,
           ('0x' || left(md5('1:' || name), 8))::BIGINT % 5 != fold AS is_train
    FROM split, range(5) AS folds (fold)
    WHERE NOT is_test
    UNION ALL
    SELECT 'holdout', na_sales, $levels, NOT is_test FROM split
),
tuned_0 AS (
    SELECT *, avg(if(is_train, y, NULL)) OVER (PARTITION BY fit) AS prediction, 0 AS turn, true AS is_best FROM folded
),
tuned_1 AS MATERIALIZED (WITH previous AS (FROM tuned_0), $tune_next_factor),
tuned_2 AS MATERIALIZED (WITH previous AS (FROM tuned_1), $tune_next_factor),
tuned_3 AS MATERIALIZED (WITH previous AS (FROM tuned_2), $tune_next_factor),
tuned_4 AS MATERIALIZED (WITH previous AS (FROM tuned_3), $tune_next_factor),
tuned_5 AS MATERIALIZED (WITH previous AS (FROM tuned_4), $tune_next_factor),
tuned AS (FROM tuned_1 UNION ALL FROM tuned_2 UNION ALL FROM tuned_3 UNION ALL FROM tuned_4 UNION ALL FROM tuned_5)
