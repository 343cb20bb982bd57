WITH $staged
SELECT array_to_string(
           [(x IS NULL)::INT FOR x IN [year_of_release, critic_score, critic_count, user_score, user_count]], ''
       ) AS pattern,
       count(*) AS n_rows, count(*) / (SELECT count(*) FROM staged) AS share, avg(na_sales) AS mean_sales
FROM staged
GROUP BY pattern
