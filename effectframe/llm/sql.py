"""Reference implementations of selected queries in DuckDB SQL, used to validate the operators."""

BENCHMARK_OVERLAP_SQL = r"""
WITH texts AS (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (FROM documents UNION ALL BY NAME FROM benchmark)
),
items AS (SELECT item_id, words, least(len(words), 10) AS size FROM texts WHERE doc_id IS NULL AND len(words) > 0),
item_windows AS (
    SELECT item_id, unnest([words[i:i + size - 1] FOR i IN range(1, len(words) - size + 2)]) AS run FROM items
),
document_windows AS (
    SELECT doc_id, size, unnest(range(1, len(words) - size + 2)) AS start,
           unnest([words[i:i + size - 1] FOR i IN range(1, len(words) - size + 2)]) AS run
    FROM texts, (SELECT DISTINCT size FROM items)
    WHERE doc_id IS NOT NULL
),
hits AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(start, start + size)) AS place
    FROM document_windows JOIN item_windows USING (run)
)
SELECT doc_id, n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       count(place) > 0 AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM texts WHERE doc_id IS NOT NULL) LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words
"""

REPEATED_PASSAGES_SQL = r"""
WITH texts AS (SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents),
words AS (SELECT doc_id, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM texts),
windows AS (
    SELECT doc_id, place, md5(string_agg(word, ' ') OVER following) AS run
    FROM words
    WINDOW following AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
    QUALIFY count(*) OVER following = 50
),
removed AS (
    SELECT DISTINCT doc_id, unnest(range(place, place + 50)) AS place
    FROM (FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY run))
)
SELECT doc_id, n_words, n_words - count(word) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place), '')) AS kept_sha256
FROM (SELECT doc_id, len(words) AS n_words FROM texts)
LEFT JOIN (FROM words ANTI JOIN removed USING (doc_id, place)) USING (doc_id)
GROUP BY doc_id, n_words
"""

COMMON_LINES_SQL = r"""
WITH texts AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents),
lines AS (SELECT doc_id, generate_subscripts(lines, 1) AS place, unnest(lines) AS line FROM texts),
keyed AS (
    SELECT *, translate(
        regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
    ) AS key
    FROM lines
),
judged AS (SELECT *, key != '' AND count(DISTINCT doc_id) OVER (PARTITION BY key) >= 10 AS is_dropped FROM keyed)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (is_dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT is_dropped), '')) AS kept_sha256
FROM judged
GROUP BY doc_id
"""

SOURCE_AUDIT_SQL = r"""
WITH texts AS (
    SELECT doc_id, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
),
uses AS (
    SELECT doc_id, lang, source, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM texts
),
kept AS (SELECT lang, term, count(*) AS lang_n FROM uses GROUP BY ALL HAVING count(DISTINCT doc_id) >= 10),
sources AS (SELECT DISTINCT lang, source FROM texts),
counts AS (
    SELECT lang, source, term, lang_n, count(doc_id) AS n
    FROM sources JOIN kept USING (lang) LEFT JOIN uses USING (lang, source, term)
    GROUP BY ALL
),
shares AS (
    SELECT *, 1 + 1000000000 * (n + 2) // sum(n + 2) OVER own AS p,
           1 + 1000000000 * (lang_n + 2) // sum(lang_n + 2) OVER own AS q
    FROM counts
    WINDOW own AS (PARTITION BY lang, source)
),
parts AS (
    SELECT one.lang, one.source, 'pair' AS part, other.source AS item,
           coalesce(sum((a.p - b.p) * (a.p - b.p) // (a.p + b.p)), 0) AS value
    FROM sources one
    JOIN sources other ON other.lang = one.lang AND other.source != one.source
    LEFT JOIN shares a ON a.lang = one.lang AND a.source = one.source
    LEFT JOIN shares b ON b.lang = one.lang AND b.source = other.source AND b.term = a.term
    GROUP BY ALL
    UNION ALL
    SELECT lang, source, 'term', term, (p - q) * (p - q) // (p + q) FROM shares WHERE n > 0 AND p > q
)
SELECT lang, source, part, item, value::BIGINT AS value,
       (row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item))::INTEGER AS rank
FROM parts
QUALIFY part = 'pair' OR rank <= 10
"""

_SQUARED_DISTANCE_SQL = "list_sum([(point[i] - centroid[i]) * (point[i] - centroid[i]) FOR i IN range(1, 65)])::BIGINT"

EMBEDDING_CLUSTERS_SQL = f"""
WITH RECURSIVE points AS (
    SELECT vec_id, [floor(256 * x::DOUBLE)::BIGINT FOR x IN embedding] AS point,
           row_number() OVER (ORDER BY sha256('2:' || vec_id)) AS draw
    FROM embeddings
    WHERE len(embedding) = 64 AND len([x FOR x IN embedding IF isfinite(x)]) = 64
),
centroids(step, cluster, centroid) AS (
    SELECT 0, (draw - 1)::INTEGER, point FROM points WHERE draw <= 40
    UNION ALL
    SELECT step + 1, cluster, list(coalesce((total - (total % n + n) % n) // n, unmoved)::BIGINT ORDER BY axis)
    FROM (
        SELECT step, cluster, axis, any_value(centroid[axis]) AS unmoved,
               sum(point[axis]) FILTER (place = 1) AS total, sum(1) FILTER (place = 1) AS n
        FROM (
            SELECT *, row_number() OVER (PARTITION BY vec_id ORDER BY {_SQUARED_DISTANCE_SQL}, cluster) AS place
            FROM points, centroids
            WHERE step < 5
        ), range(1, 65) axes(axis)
        GROUP BY step, cluster, axis
    )
    GROUP BY step, cluster
),
assigned AS (
    SELECT vec_id, cluster, centroid, {_SQUARED_DISTANCE_SQL} AS distance
    FROM points, centroids
    WHERE step = 5
    QUALIFY row_number() OVER (PARTITION BY vec_id ORDER BY distance, cluster) = 1
)
SELECT vec_id, cluster, distance, (sum(distance) OVER (PARTITION BY cluster))::BIGINT AS cluster_inertia,
       (sum(distance) OVER ())::BIGINT AS inertia, sha256(array_to_string(centroid, ',')) AS centroid_sha256
FROM assigned
"""
