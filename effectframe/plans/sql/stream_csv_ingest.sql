WITH $lines
SELECT file_name, count(*) FILTER (is_header) AS n_headers,
       count(*) FILTER (is_record AND fields[1] IS NULL) AS n_nameless,
       count(*) FILTER (is_record AND fields[1] IS NOT NULL) AS n_loaded,
       count(*) FILTER (NOT is_record AND NOT is_header) AS n_malformed,
       coalesce(sum(numbers[6]) FILTER (is_record AND fields[1] IS NOT NULL), 0) AS na_total
FROM lines
GROUP BY file_name
