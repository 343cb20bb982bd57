WITH $staged
SELECT factor, level, count(*) AS n_rows, count(*) / (SELECT count(*) FROM staged) AS share
FROM (SELECT unnest($factors) AS factor, unnest($levels) AS level FROM staged)
GROUP BY factor, level
