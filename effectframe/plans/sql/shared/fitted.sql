fitted_0 AS (
    SELECT *, avg(if(is_train, y, NULL)) OVER (PARTITION BY fit, penalty) AS mean, mean AS prediction,
           1 AS turn, []::DOUBLE[] AS effects, []::BIGINT[] AS sizes
    FROM cases
),
fitted_1 AS (WITH previous AS (FROM fitted_0) $fit_next_factor),
fitted_2 AS (WITH previous AS (FROM fitted_1) $fit_next_factor),
fitted_3 AS (WITH previous AS (FROM fitted_2) $fit_next_factor),
fitted_4 AS (WITH previous AS (FROM fitted_3) $fit_next_factor),
fitted_5 AS (WITH previous AS (FROM fitted_4) $fit_next_factor),
fitted AS (WITH previous AS (FROM fitted_5) $fit_next_factor)
