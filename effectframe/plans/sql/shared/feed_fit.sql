$history,
$scrapes,
cases AS (
    SELECT *, 'all' AS fit, scrape_id IS NULL AS is_train, $standard_model
    FROM (FROM history UNION ALL BY NAME FROM scrapes)
),
$fitted
