$lines,
staged AS (
    WITH raw AS (
        SELECT row_number() OVER (ORDER BY file_name, line_id) AS row_id, $record_fields FROM lines WHERE is_record
    )
    $stage_raw
)
