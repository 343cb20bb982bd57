WITH $train_histograms
FROM histograms
