WITH $scrapes
SELECT row_id, * EXCLUDE (row_id, sent_at) FROM scrapes QUALIFY $is_latest
