WITH $history,
$announced,
seen AS (SELECT unnest($factors) AS factor, unnest($levels) AS level FROM history),
wanted AS (SELECT unnest($factors) AS factor, unnest($levels) AS level FROM announced)
SELECT factor, level, count(*) AS n_rows, count(*) / (SELECT count(*) FROM announced) AS share
FROM wanted ANTI JOIN seen ON wanted.factor = seen.factor AND wanted.level IS NOT DISTINCT FROM seen.level
GROUP BY factor, level
