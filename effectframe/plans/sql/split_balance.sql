WITH $stratified
SELECT factor, level, count(*) FILTER (NOT is_test) AS n_train, count(*) FILTER (is_test) AS n_test,
       n_test / count(*) AS test_share, avg(na_sales) FILTER (NOT is_test) AS train_mean,
       avg(na_sales) FILTER (is_test) AS test_mean
FROM (SELECT * REPLACE (sales_rank::VARCHAR AS sales_rank) FROM split)
UNPIVOT INCLUDE NULLS (level FOR factor IN (platform, genre, sales_rank))
GROUP BY factor, level
