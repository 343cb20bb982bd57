WITH $history_fit,
$effect_table
SELECT * EXCLUDE (fit) FROM effect_table
UNION ALL
SELECT 'mean', NULL, count(*), avg(na_sales) FROM history
