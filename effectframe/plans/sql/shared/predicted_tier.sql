[$tier FOR na_sales IN [prediction]][1]
