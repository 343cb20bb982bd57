WITH $history
SELECT publisher, count(*) AS n_rows, avg(residual) AS mean_residual, sum(residual) / (n_rows + 5) AS shrunk_effect
FROM (SELECT publisher, na_sales - avg(na_sales) OVER () AS residual FROM history)
GROUP BY publisher
