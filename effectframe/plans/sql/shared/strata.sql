breaks AS (SELECT DISTINCT unnest(quantile_cont(na_sales, [0, 0.25, 0.5, 0.75, 1])) AS break FROM history),
strata AS (SELECT *, greatest(1, (SELECT count(*) FROM breaks WHERE break < na_sales))::INT AS stratum FROM history)
