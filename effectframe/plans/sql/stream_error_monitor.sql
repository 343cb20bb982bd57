WITH $feed_fit
SELECT $utc_day - days_back::INT AS window_start, count(*) AS n_scrapes, $test_rmse AS model_rmse,
       $baseline_rmse AS baseline_rmse
FROM fitted, range(7) AS week (days_back)
WHERE NOT is_train AND y IS NOT NULL
GROUP BY ALL
