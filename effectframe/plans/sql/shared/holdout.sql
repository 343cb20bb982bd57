$history,
split AS (SELECT *, row_id IN (SELECT row_id FROM holdout_rows) AS is_test FROM history)
