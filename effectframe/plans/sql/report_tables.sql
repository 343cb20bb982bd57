WITH $loaded,
$train_histograms
FROM (
    VALUES ('table_summary', 15),
           ('head_rows', (SELECT least(count(user_score), 6) FROM loaded)),
           ('tier_frequency', (SELECT count(*) FROM (SELECT DISTINCT sales_rank FROM loaded))),
           ('top_n_with_ties',
            (SELECT count(*) FROM (FROM history QUALIFY rank() OVER (ORDER BY na_sales DESC) <= 10))),
           ('numeric_summary', 1),
           ('missing_by_column', 15),
           ('missing_map', (SELECT 15 * count(DISTINCT row_id - (row_id % 100 + 100) % 100) FROM train)),
           ('train_histograms', (SELECT count(*) FROM histograms)),
           ('correlation_matrix', 121),
           ('model_leaderboard', 7),
           ('best_model', 1),
           ('leaderboard_baseline', 1),
           ('leaderboard_plain', 3)
) AS written (table_name, n_rows)
