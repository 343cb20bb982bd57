WITH $stratified,
winner AS (
    WITH $models
    SELECT model_id, n_factors, penalty AS chosen_penalty, holdout_rmse
    FROM models
    WHERE holdout_rmse IS NOT NULL
    ORDER BY round(holdout_rmse, 12), model_id
    LIMIT 1
),
$announced,
cases AS (
    SELECT game_id, winner.*, 'all' AS fit, game_id IS NULL AS is_train, coalesce(chosen_penalty, 0) AS penalty,
           na_sales AS y, $levels[1:5] AS levels
    FROM (FROM history UNION ALL BY NAME FROM announced), winner
),
$fitted
SELECT game_id, model_id, chosen_penalty AS penalty, holdout_rmse,
       mean + coalesce(list_sum(effects[1:n_factors]), 0) AS prediction
FROM fitted
WHERE NOT is_train
