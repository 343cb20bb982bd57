WITH $history,
$strata,
cases AS (
    SELECT fit, $standard_model,
           row_number() OVER (PARTITION BY fit, stratum ORDER BY md5(fit || ':' || row_id), row_id)
           > ceil(count(*) OVER (PARTITION BY fit, stratum) / 5) AS is_train
    FROM strata, generate_series(1, 5) AS seeds (fit)
),
$fitted
SELECT fit::INT AS seed, count(*) FILTER (NOT is_train) AS n_test,
       $baseline_rmse AS baseline_rmse, $test_rmse AS model_rmse
FROM fitted
GROUP BY fit
