$stratified,
plotted AS (
    SELECT 'sales' AS chart, na_sales AS value FROM train
    UNION ALL SELECT 'tier', sales_rank FROM train
    UNION ALL SELECT 'low_sales', na_sales FROM train WHERE na_sales <= 0.5
),
$histograms
