WITH $history
SELECT *, sum(centred) OVER level / (count(*) OVER level + 5) AS effect, centred - effect AS residual
FROM (SELECT row_id, critic_score, na_sales - avg(na_sales) OVER () AS centred FROM history)
WINDOW level AS (PARTITION BY critic_score)
