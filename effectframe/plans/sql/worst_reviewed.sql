WITH $loaded
SELECT publisher, count(critic_score) OVER (PARTITION BY publisher) AS n_scored, critic_score AS min_score,
       if(critic_score IS NULL, NULL, row_id) AS row_id, if(critic_score IS NULL, NULL, name) AS name
FROM loaded
QUALIFY row_number() OVER (PARTITION BY publisher ORDER BY critic_score NULLS LAST, loaded.row_id) = 1
