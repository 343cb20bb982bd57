WITH $staged,
plotted AS (SELECT chart, value FROM staged UNPIVOT (value FOR chart IN ($numeric_columns))),
$histograms
SELECT * RENAME (chart AS column_name) FROM histograms
