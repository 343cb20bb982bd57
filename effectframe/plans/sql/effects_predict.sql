WITH $history_fit
SELECT row_id, mean AS mean_sales, effects[1] AS platform_effect, effects[2] AS genre_effect,
       effects[3] AS critic_effect, effects[4] AS user_effect, effects[5] AS year_effect, prediction
FROM fitted
