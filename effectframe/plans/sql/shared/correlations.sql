stacked AS (
    SELECT row_id, column_name, value
    FROM correlated UNPIVOT INCLUDE NULLS (value FOR column_name IN ($numeric_columns, sales_rank))
),
correlations AS (
    SELECT a.column_name AS col_a, b.column_name AS col_b, count(*) AS n_rows,
           count(a.value + b.value) AS n_pairs, nullif(corr(a.value, b.value), 'NaN') AS correlation
    FROM stacked a JOIN stacked b USING (row_id) GROUP BY ALL
)
