effect_table AS (
    SELECT fit, $factors[position] AS factor, levels[position] AS level, count(*) AS n_rows,
           any_value(effects[position]) AS effect
    FROM (SELECT *, generate_subscripts(levels, 1) AS position FROM fitted)
    GROUP BY ALL
)
