scrapes AS (WITH raw AS (SELECT DISTINCT * FROM release_feed) $stage_raw)
