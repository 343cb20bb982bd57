WITH $loaded,
stacked AS (SELECT target, value FROM loaded UNPIVOT (value FOR target IN ($sales_columns))),
breaks AS (
    SELECT DISTINCT target, unnest(quantile_cont(value, [0, 0.25, 0.5, 0.75, 1])) AS break
    FROM stacked GROUP BY target
),
strata AS (
    SELECT target, (row_number() OVER ascending)::INT AS stratum, break AS lower_break,
           lead(break, 1, break) OVER ascending AS upper_break
    FROM breaks
    WINDOW ascending AS (PARTITION BY target ORDER BY break)
    QUALIFY stratum = 1 OR upper_break > lower_break
)
SELECT strata.*, count(value) AS n_rows, ceil(n_rows / 5)::BIGINT AS n_test
FROM strata LEFT JOIN stacked
  ON stacked.target = strata.target AND value <= upper_break AND (value > lower_break OR stratum = 1)
GROUP BY strata.target, stratum, lower_break, upper_break
