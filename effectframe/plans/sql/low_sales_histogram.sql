WITH $train_histograms
SELECT * EXCLUDE (chart) FROM histograms WHERE chart = 'low_sales'
