announced AS (WITH raw AS (FROM announced_games UNION ALL BY NAME FROM game_releases WHERE false) $stage_raw)
