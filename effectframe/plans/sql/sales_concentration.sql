WITH $history,
ranked AS (
    SELECT na_sales, row_number() OVER (ORDER BY na_sales DESC) AS place, count(*) OVER () AS n,
           sum(na_sales) OVER () AS all_units
    FROM history
)
SELECT top_percent::INT AS top_percent, count(*) AS n_rows, min(na_sales) AS min_sales, sum(na_sales) AS units,
       units / nullif(any_value(all_units), 0) AS share
FROM generate_series(1, 100) AS percents (top_percent) JOIN ranked ON place <= (n * top_percent + 99) // 100
GROUP BY top_percent
