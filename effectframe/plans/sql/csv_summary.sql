WITH $lines,
$value_kinds,
typed AS (
    SELECT name, column_no, bool_or(kind = 'text') OVER (PARTITION BY column_no) AS is_text,
           if(is_text, NULL, number) AS value
    FROM kinds
)
SELECT [$listing_names][column_no] AS column_name, column_no::INT AS column_no, if(is_text, 'text', 'numeric') AS kind,
       count(*) AS n_rows, if(is_text, NULL, count(*) - count(value)) AS n_missing, $six_numbers
FROM typed
WHERE name IS NOT NULL
GROUP BY column_no, is_text
