candidates AS (
    SELECT fit, y, levels, is_train, prediction, previous.turn + 1 AS turn, doubling.penalty,
           count(nullif(is_train, false)) OVER (PARTITION BY fit, doubling.penalty, levels[previous.turn + 1]) AS level_rows
    FROM previous, doubling
    WHERE is_best
),
tried AS (
    SELECT * REPLACE (prediction + $level_effect AS prediction)
    FROM candidates
    WINDOW level AS (PARTITION BY fit, penalty, levels[turn])
),
curve AS (
    SELECT penalty, $test_rmse AS cv_rmse, row_number() OVER (ORDER BY round(cv_rmse, 12), penalty) = 1 AS is_best
    FROM tried
    WHERE fit != 'holdout'
    GROUP BY penalty
)
FROM tried JOIN curve USING (penalty)
