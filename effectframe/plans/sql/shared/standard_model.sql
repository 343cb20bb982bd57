5 AS penalty, na_sales AS y, $levels[1:5] AS levels
