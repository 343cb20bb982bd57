WITH $history,
cells AS (
    SELECT a, b, levels[a] AS level_a, levels[b] AS level_b, count(*) AS n
    FROM (SELECT $levels AS levels FROM history), generate_series(1, 5) AS x (a), generate_series(1, 5) AS y (b)
    WHERE a < b
    GROUP BY ALL
),
margins AS (
    SELECT *, sum(n) OVER (PARTITION BY a, b, level_a) AS n_a, sum(n) OVER (PARTITION BY a, b, level_b) AS n_b
    FROM cells
)
SELECT $factors[a] AS factor_a, $factors[b] AS factor_b, count(*) AS n_combinations,
       sqrt(greatest(sum(n * n / (n_a * n_b)) - 1, 0)
            / nullif(least(count(DISTINCT [level_a]), count(DISTINCT [level_b])) - 1, 0)) AS cramers_v
FROM margins
GROUP BY a, b
