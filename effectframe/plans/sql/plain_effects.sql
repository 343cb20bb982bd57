WITH $plain_fit,
$effect_table
SELECT * EXCLUDE (fit) FROM effect_table
