sqrt(avg((y - mean) ** 2) FILTER (NOT is_train))
