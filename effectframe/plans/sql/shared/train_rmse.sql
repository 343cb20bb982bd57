sqrt(avg((y - prediction) ** 2) FILTER (is_train))
