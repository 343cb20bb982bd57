WITH $staged
FROM staged WHERE na_sales <= 0.5
