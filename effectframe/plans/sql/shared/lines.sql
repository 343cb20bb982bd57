lines AS (
    SELECT *, starts_with(line_text, 'Name,Platform,') AS is_header,
           if(
               regexp_full_match(line_text, '("([^"]|"")*"|[^",]*)(,("([^"]|"")*"|[^",]*))*'),
               [nullif(if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field), 'NA')
                FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)],
               NULL
           ) AS fields,
           NOT is_header AND coalesce(len(fields) = 14, false) AS is_record,
           [$number_of_text FOR text IN fields] AS numbers
    FROM scrape_lines
    WHERE trim(line_text, ' ') != ''
)
