WITH $loaded
FROM loaded WHERE user_score IS NOT NULL ORDER BY row_id LIMIT 6
