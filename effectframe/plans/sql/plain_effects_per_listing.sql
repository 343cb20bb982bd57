WITH $plain_fit
SELECT row_id, platform, genre, effects[1] AS platform_effect, effects[2] AS genre_effect FROM fitted
