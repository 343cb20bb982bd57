ranges AS (
    SELECT chart, min(value) AS low,
           CASE WHEN chart = 'tier' THEN 1 WHEN max(value) = low THEN 0.1 ELSE (max(value) - low) / 9 END AS width,
           width / 2 + floor((low - width / 2) / width) * width AS origin
    FROM plotted GROUP BY chart
),
binned AS (
    SELECT chart, greatest(1, ceil((value - origin) / width - 1e-8))::INT AS bin, count(*) AS n_rows
    FROM plotted JOIN ranges USING (chart) GROUP BY ALL
),
histograms AS (
    SELECT chart, bin, origin + (bin - 1) * width AS lower_edge, origin + bin * width AS upper_edge,
           coalesce(n_rows, 0) AS n_rows
    FROM (SELECT chart, unnest(generate_series(1, max(bin)))::INT AS bin FROM binned GROUP BY chart)
    JOIN ranges USING (chart) LEFT JOIN binned USING (chart, bin)
)
