staged AS (WITH raw AS (FROM game_releases) $stage_raw)
