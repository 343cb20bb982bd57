WITH $history
SELECT platform, genre, count(*) AS n_rows, count(critic_score) AS n_critic, count(user_score) AS n_user,
       nullif(corr(critic_score, na_sales), 'NaN') AS critic_correlation,
       nullif(corr(user_score, na_sales), 'NaN') AS user_correlation
FROM history
GROUP BY platform, genre
