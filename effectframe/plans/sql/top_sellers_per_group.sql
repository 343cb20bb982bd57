WITH $loaded
SELECT region, platform, row_id, name, units, rank() OVER (PARTITION BY region, platform ORDER BY units DESC) AS place
FROM loaded UNPIVOT (units FOR region IN ($sales_columns))
QUALIFY place <= 10
