$stratified,
cells AS (
    SELECT *, list_position([$listing_names, 'sales_rank'], column_name) AS column_no
    FROM (SELECT row_id, COLUMNS(* EXCLUDE (row_id)) IS NULL FROM train)
    UNPIVOT (is_missing FOR column_name IN (name, platform, genre, publisher, $numeric_columns, sales_rank))
)
