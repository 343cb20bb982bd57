SELECT * EXCLUDE (effect, level_rows) REPLACE (
    turn + 1 AS turn,
    prediction + effect AS prediction,
    list_append(effects, effect) AS effects,
    list_append(sizes, level_rows) AS sizes
)
FROM (
    SELECT *, count(nullif(is_train, false)) OVER level AS level_rows,
           if(turn <= len(levels), $level_effect, 0) AS effect
    FROM previous
    WINDOW level AS (PARTITION BY fit, penalty, levels[turn])
)
