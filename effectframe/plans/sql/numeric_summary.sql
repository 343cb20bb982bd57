WITH $loaded
SELECT count(value) AS n_values, count(*) - count(value) AS n_missing, $six_numbers
FROM (SELECT na_sales AS value FROM loaded)
