loaded AS (
    WITH raw AS (FROM game_releases)
    SELECT *, $tier AS sales_rank FROM ($finite_raw) WHERE name IS NOT NULL
)
