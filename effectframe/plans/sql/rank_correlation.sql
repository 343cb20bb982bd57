WITH $history,
stacked AS (
    SELECT column_name, value, na_sales, value IS NOT NULL AS is_pair
    FROM history UNPIVOT INCLUDE NULLS (
        value FOR column_name IN (year_of_release, critic_score, critic_count, user_score, user_count)
    )
),
ranked AS (
    SELECT column_name, is_pair,
           (rank() OVER by_value + count(*) OVER by_value) / 2 AS value_rank,
           (rank() OVER by_sales + count(*) OVER by_sales) / 2 AS sales_rank
    FROM stacked
    WINDOW by_value AS (PARTITION BY column_name, is_pair ORDER BY value),
           by_sales AS (PARTITION BY column_name, is_pair ORDER BY na_sales)
)
SELECT column_name, count(*) FILTER (is_pair) AS n_pairs,
       nullif(corr(value_rank, sales_rank) FILTER (is_pair), 'NaN') AS correlation
FROM ranked
GROUP BY column_name
