WITH $holdout,
$announced,
cases AS (
    SELECT NULL AS game_id, 'holdout' AS fit, NOT is_test AS is_train, $standard_model FROM split
    UNION ALL
    SELECT game_id, 'holdout', false, $standard_model FROM announced
),
$fitted,
predicted AS (SELECT game_id, y, prediction, $predicted_tier AS predicted_rank FROM fitted WHERE NOT is_train),
ranges AS (
    SELECT predicted_rank, count(*) AS n_similar, quantile_cont(y, [0.1, 0.5, 0.9]) AS sales
    FROM predicted
    WHERE game_id IS NULL
    GROUP BY predicted_rank
)
SELECT game_id, prediction, predicted_rank, coalesce(n_similar, 0) AS n_similar,
       sales[1] AS sales_low, sales[2] AS sales_median, sales[3] AS sales_high
FROM predicted LEFT JOIN ranges USING (predicted_rank)
WHERE game_id IS NOT NULL
