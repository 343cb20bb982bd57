WITH $lines
SELECT file_name, $record_fields FROM lines WHERE is_record
