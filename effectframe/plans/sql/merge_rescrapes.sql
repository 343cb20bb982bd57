WITH $merged,
raw AS (FROM merged)
$finite_raw
