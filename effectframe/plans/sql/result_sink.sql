WITH raw AS (
    SELECT * REPLACE (
        nullif(name, 'NA') AS name, nullif(platform, 'NA') AS platform, nullif(genre, 'NA') AS genre,
        nullif(publisher, 'NA') AS publisher, nullif(year_of_release, 'NA') AS year_of_release,
        nullif(user_score, 'NA') AS user_score
    )
    FROM game_releases
)
$finite_raw
