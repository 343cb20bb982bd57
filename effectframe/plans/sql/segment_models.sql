WITH $holdout,
segmented AS (
    SELECT *, if(na_sales > cut, 'hit', 'low') AS segment
    FROM split, (SELECT quantile_cont(na_sales, 0.75) AS cut FROM split WHERE NOT is_test)
),
cases AS (
    SELECT segment, cut, unnest([segment, 'pooled']) AS fit, NOT is_test AS is_train, $standard_model
    FROM segmented
),
$fitted,
scores AS (
    SELECT segment, cut, fit, $sizes, $baseline_rmse AS baseline_rmse, $test_rmse AS rmse
    FROM fitted GROUP BY ALL
)
SELECT own.* EXCLUDE (fit, rmse), own.rmse AS segment_rmse, pooled.rmse AS pooled_rmse
FROM scores AS own JOIN scores AS pooled USING (segment)
WHERE own.fit = segment AND pooled.fit = 'pooled' AND own.n_train > 0
