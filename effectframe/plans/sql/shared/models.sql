cases AS (
    SELECT fit, penalty_step, penalty, na_sales AS y, $levels[1:5] AS levels, fit = 'refit' OR NOT is_test AS is_train
    FROM split, $penalty_grid, (VALUES ('holdout'), ('refit')) AS fits (fit)
    WHERE fit = 'holdout' OR is_test
),
$fitted,
curves AS (
    SELECT fit, n_factors, penalty_step, penalty, $sizes, $train_rmse AS train_rmse, $test_rmse AS test_rmse,
           sqrt(avg((y - prediction - mean) ** 2)) AS mean_twice_rmse
    FROM (
        SELECT * REPLACE (mean + coalesce(list_sum(effects[1:n_factors]), 0) AS prediction)
        FROM fitted, (VALUES (0), (1), (2), (4), (5)) AS prefixes (n_factors)
    )
    GROUP BY ALL
),
line_up (model_id, n_factors, is_tuned, method) AS (
    VALUES (1, 0, false, 'Just the average'),
           (2, 1, false, 'Platform Effect Model'),
           (3, 2, false, 'Platform + Genre Effect Model'),
           (4, 1, true, 'Regularized Platform Effect Model'),
           (5, 2, true, 'Regularized Platform + Genre Effect Model'),
           (6, 4, true, 'Regularized Platform + Genre + Critic Score + User Score Effect Model'),
           (7, 5, true, 'Regularized Platform + Genre + Critic Score + User Score + Year of Release Effect Model')
),
tuned AS (
    FROM line_up JOIN curves USING (n_factors)
    WHERE fit = 'holdout' AND (is_tuned OR penalty = 0)
    QUALIFY row_number() OVER (PARTITION BY model_id ORDER BY round(train_rmse, 12), penalty) = 1
),
models AS (
    SELECT model_id, method, n_factors, if(n_factors > 0, penalty, NULL) AS penalty, tuned.n_train, tuned.n_test,
           tuned.train_rmse, tuned.test_rmse AS holdout_rmse, refit.train_rmse AS refit_rmse,
           CASE model_id WHEN 1 THEN holdout_rmse WHEN 3 THEN refit.mean_twice_rmse ELSE refit_rmse END AS rmse
    FROM tuned LEFT JOIN (FROM curves WHERE fit = 'refit') AS refit USING (n_factors, penalty)
)
