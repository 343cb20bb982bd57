count(*) FILTER (is_train) AS n_train, count(*) FILTER (NOT is_train) AS n_test
