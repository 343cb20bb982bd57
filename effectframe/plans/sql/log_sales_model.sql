WITH $holdout,
cases AS (
    SELECT fit, 5 AS penalty, na_sales, if(fit = 'log', ln(1 + greatest(na_sales, 0)), na_sales) AS y,
           $levels[1:5] AS levels, NOT is_test AS is_train
    FROM split, (VALUES ('raw'), ('log')) AS scales (fit)
),
$fitted
SELECT fit AS target_scale, sqrt(avg(error ** 2)) AS rmse, avg(abs(error)) AS mae, avg((error > 0)::INT) AS share_over
FROM (SELECT fit, if(is_train, NULL, if(fit = 'log', exp(prediction) - 1, prediction) - na_sales) AS error FROM fitted)
GROUP BY fit
