WITH $history,
$announced,
shares AS (
    SELECT factor, level, bool_and(is_new) AS is_unseen,
           count(*) FILTER (is_new) / nullif((SELECT count(*) FROM announced), 0) AS new_share,
           count(*) FILTER (NOT is_new) / nullif((SELECT count(*) FROM history), 0) AS history_share
    FROM (
        SELECT unnest($factors) AS factor, unnest($levels) AS level, true AS is_new FROM announced
        UNION ALL
        SELECT unnest($factors), unnest($levels), false FROM history
    )
    GROUP BY factor, level
)
SELECT factor, count(*) FILTER (is_unseen) AS n_unseen_levels, sum(new_share * is_unseen::INT) AS unseen_share,
       sum(abs(new_share - history_share)) / 2 AS distance
FROM shares
GROUP BY factor
