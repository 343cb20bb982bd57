WITH $lines,
$value_kinds
SELECT column_no::INT AS column_no, [$listing_names][column_no] AS column_name,
       count(*) FILTER (kind = 'missing') AS n_missing, count(*) FILTER (kind = 'whole') AS n_whole,
       count(*) FILTER (kind = 'decimal') AS n_decimal, count(*) FILTER (kind = 'text') AS n_text,
       CASE WHEN n_text > 0 THEN 'text' WHEN n_decimal > 0 THEN 'decimal' WHEN n_whole > 0 THEN 'whole'
            ELSE 'unknown' END AS inferred_type
FROM generate_series(1, 14) AS numbers (column_no) LEFT JOIN kinds USING (column_no)
GROUP BY column_no
