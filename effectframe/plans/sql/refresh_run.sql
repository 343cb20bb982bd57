WITH latest AS (FROM release_feed WHERE name IS NOT NULL QUALIFY $is_latest),
staged AS (
    WITH raw AS (FROM game_releases ANTI JOIN latest USING (row_id) UNION ALL BY NAME FROM latest)
    $stage_raw
),
history AS (FROM staged WHERE na_sales IS NOT NULL),
$split_history
SELECT staged.* EXCLUDE (scrape_id, scraped_at, sent_at), staged.scrape_id, staged.scraped_at, staged.sent_at,
       CASE is_test WHEN true THEN 'test' WHEN false THEN 'train' ELSE 'set_aside' END AS split_set
FROM staged LEFT JOIN split USING (row_id)
