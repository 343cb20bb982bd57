WITH $staged
SELECT row_id, critic_score, user_score FROM staged
