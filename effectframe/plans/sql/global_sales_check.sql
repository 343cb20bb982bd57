WITH $loaded,
gaps AS (
    SELECT *, na_sales + eu_sales + jp_sales + other_sales AS region_sum, global_sales - region_sum AS gap
    FROM loaded
)
SELECT row_id, if(gap IS NULL, 'incomplete', 'mismatch') AS problem, global_sales, region_sum, gap
FROM gaps
WHERE gap IS NULL OR abs(gap) > 0.025
