(1 + (na_sales >= 0.05)::INT + (na_sales >= 0.1)::INT + (na_sales >= 0.25)::INT
   + (na_sales >= 0.5)::INT + (na_sales >= 1)::INT)
