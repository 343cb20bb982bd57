WITH $history
SELECT column_name, count(*) AS n_rows, count(*) - count(value) AS n_missing,
       if(n_missing = 0, avg(value), NULL) AS mean, avg(value) AS mean_present
FROM history UNPIVOT INCLUDE NULLS (value FOR column_name IN ($numeric_columns))
GROUP BY column_name
