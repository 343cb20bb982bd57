WITH $holdout,
cases AS (
    SELECT platform, []::VARCHAR[] AS fit, NOT is_test AS is_train, $standard_model FROM split
    UNION ALL
    SELECT platform, [platform], NOT is_test, 5, na_sales, $levels[2:5] FROM split
),
$fitted,
scores AS (
    SELECT platform, len(fit) = 1 AS is_own, $sizes, any_value(mean) AS mean, $test_rmse AS rmse
    FROM fitted GROUP BY ALL
)
SELECT platform, n_train, n_test, max(mean) FILTER (is_own) AS mean_sales, max(rmse) FILTER (is_own) AS own_rmse,
       max(rmse) FILTER (NOT is_own) AS pooled_rmse
FROM scores
WHERE n_train > 0
GROUP BY ALL
