SELECT * REPLACE (
    if(isfinite(na_sales), na_sales, NULL) AS na_sales,
    if(isfinite(eu_sales), eu_sales, NULL) AS eu_sales,
    if(isfinite(jp_sales), jp_sales, NULL) AS jp_sales,
    if(isfinite(other_sales), other_sales, NULL) AS other_sales,
    if(isfinite(global_sales), global_sales, NULL) AS global_sales
)
FROM raw
