WITH $feed_fit
SELECT scrape_id, row_id, na_sales, prediction FROM fitted WHERE NOT is_train
