WITH $staged
SELECT coalesce(nullif(concat_ws(
           ',',
           if(grouping(platform) = 0, 'platform', NULL),
           if(grouping(genre) = 0, 'genre', NULL),
           if(grouping(publisher) = 0, 'publisher', NULL),
           if(grouping(year_of_release) = 0, 'year_of_release', NULL)
       ), ''), 'all') AS grouped_by,
       platform, genre, publisher, year_of_release, count(*) AS n_rows, count(*) FILTER (na_sales >= 1) AS n_top_tier,
       sum(na_sales) AS na_sales, sum(eu_sales) AS eu_sales, sum(jp_sales) AS jp_sales,
       sum(other_sales) AS other_sales, sum(global_sales) AS global_sales
FROM staged
GROUP BY CUBE (platform, genre, publisher, year_of_release)
HAVING count(*) > 0
