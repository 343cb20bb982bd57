sqrt(avg((y - prediction) ** 2) FILTER (NOT is_train))
