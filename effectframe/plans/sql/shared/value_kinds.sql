kinds AS (
    SELECT *,
           CASE WHEN coalesce(text, '') IN ('', 'NA') THEN 'missing'
                WHEN regexp_full_match(text, '[+-]?[0-9]+') THEN 'whole'
                WHEN regexp_full_match(text, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN 'decimal'
                ELSE 'text' END AS kind
    FROM (
        SELECT fields[1] AS name, generate_subscripts(fields, 1) AS column_no, trim(unnest(fields), ' ') AS text,
               unnest(numbers) AS number
        FROM lines WHERE is_record
    )
)
