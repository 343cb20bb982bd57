latest AS (FROM release_feed WHERE name IS NOT NULL QUALIFY $is_latest),
merged AS (
    SELECT row_id, if(row_id IN (SELECT row_id FROM game_releases), 'updated', 'inserted') AS status,
           * EXCLUDE (row_id, scraped_at, sent_at)
    FROM latest
    UNION ALL BY NAME
    SELECT 'kept' AS status, * FROM game_releases ANTI JOIN latest USING (row_id)
)
