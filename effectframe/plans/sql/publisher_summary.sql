WITH $history
SELECT publisher, count(*) AS n_rows, count(*) FILTER (value >= 1) AS n_top_tier, $six_numbers
FROM (SELECT publisher, na_sales AS value FROM history)
GROUP BY publisher
