WITH $loaded
SELECT sales_rank, $tier_label AS label, count(*) AS n_rows,
       (row_number() OVER (ORDER BY sales_rank DESC NULLS LAST))::INT AS sort_order
FROM loaded
GROUP BY sales_rank
