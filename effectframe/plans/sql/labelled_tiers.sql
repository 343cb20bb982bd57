WITH $loaded
SELECT row_id, sales_rank, $tier_label AS label FROM loaded
