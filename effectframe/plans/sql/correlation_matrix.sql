WITH $stratified,
correlated AS (FROM train),
$correlations
SELECT col_a, col_b, CASE WHEN col_a = col_b THEN 1 WHEN n_pairs = n_rows THEN correlation END AS correlation
FROM correlations
