WITH $scrapes
SELECT $utc_day AS scrape_day, sales_rank, count(*) AS n_scrapes, count(*) - count(critic_score) AS n_no_critic,
       count(*) - count(user_score) AS n_no_user, count(*) - count(year_of_release) AS n_no_year
FROM scrapes
GROUP BY ALL
