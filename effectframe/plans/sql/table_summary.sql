WITH $loaded,
described AS (SELECT unnest(names) AS column_name, generate_subscripts(names, 1)::INT AS column_no
              FROM (SELECT [$listing_names, 'sales_rank'] AS names)),
numbers AS (
    SELECT column_name, count(*) - count(value) AS n_missing, $six_numbers
    FROM loaded UNPIVOT INCLUDE NULLS (
        value FOR column_name IN ($sales_columns, critic_score, critic_count, user_count, sales_rank)
    )
    GROUP BY column_name
)
SELECT column_name, column_no, if(n_missing IS NULL, 'text', 'numeric') AS kind,
       (SELECT count(*) FROM loaded) AS n_rows, numbers.* EXCLUDE (column_name)
FROM described LEFT JOIN numbers USING (column_name)
