WITH $history,
$announced,
cases AS (
    SELECT game_id, 'all' AS fit, game_id IS NULL AS is_train, $standard_model
    FROM (FROM history UNION ALL BY NAME FROM announced)
),
$fitted
SELECT game_id, prediction, len([size FOR size IN sizes[1:5] IF size = 0])::INT AS n_unseen
FROM fitted
WHERE NOT is_train
