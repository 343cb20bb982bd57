na_sales, eu_sales, jp_sales, other_sales, global_sales
