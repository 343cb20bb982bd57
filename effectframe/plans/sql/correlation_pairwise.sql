WITH $staged,
correlated AS (FROM staged),
$correlations
SELECT col_a, col_b, n_pairs, correlation FROM correlations WHERE col_a < col_b
