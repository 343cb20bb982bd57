$strata,
split AS (
    SELECT *, row_number() OVER (PARTITION BY stratum ORDER BY md5('1:' || row_id), row_id)
              <= ceil(count(*) OVER (PARTITION BY stratum) / 5) AS is_test
    FROM strata
)
