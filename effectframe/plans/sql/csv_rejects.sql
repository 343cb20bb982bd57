WITH $lines
SELECT line_id, file_name, line_text,
       CASE WHEN fields IS NULL THEN 'quoting' WHEN len(fields) < 14 THEN 'too_few'
            WHEN len(fields) > 14 THEN 'too_many' WHEN fields[1] IS NULL THEN 'no_name' END AS reason,
       len(fields)::INT AS n_fields
FROM lines
WHERE NOT is_header AND reason IS NOT NULL
