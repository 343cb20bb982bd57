WITH $history,
$merged,
revised AS (WITH raw AS (FROM merged) $stage_raw),
cases AS (
    SELECT 'before' AS fit, true AS is_train, $standard_model FROM history
    UNION ALL
    SELECT 'after', true, $standard_model FROM revised WHERE na_sales IS NOT NULL
),
$fitted,
$effect_table
SELECT factor, level,
       coalesce(max(n_rows) FILTER (fit = 'before'), 0) AS n_before,
       coalesce(max(n_rows) FILTER (fit = 'after'), 0) AS n_after,
       max(effect) FILTER (fit = 'before') AS effect_before, max(effect) FILTER (fit = 'after') AS effect_after
FROM effect_table
GROUP BY factor, level
