$history,
$split_history,
train AS (SELECT * EXCLUDE (stratum, is_test) FROM split WHERE NOT is_test)
