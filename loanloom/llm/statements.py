"""Independent brute-force reference queries in DuckDB SQL, used to validate two of the jobs on small tables."""

BENCHMARK_OVERLAP = r"""
WITH texts AS (
    SELECT 'document' AS side, doc_id AS id, text FROM documents
    UNION ALL
    SELECT 'item', item_id, text FROM benchmark
),
worded AS (
    SELECT side, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM texts
),
widths AS (SELECT DISTINCT least(len(words), 10) AS width FROM worded WHERE side = 'item' AND len(words) > 0),
runs AS (
    SELECT side, id, width, unnest(range(1, len(words) - width + 2)) AS start,
        unnest([array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]) AS run
    FROM worded, widths
    WHERE side = 'document' OR width = least(len(words), 10)
),
hits AS (
    SELECT document.id, item.id AS item_id, unnest(range(document.start, document.start + document.width)) AS place
    FROM runs AS document JOIN runs AS item USING (run)
    WHERE document.side = 'document' AND item.side = 'item'
),
totals AS (
    SELECT id, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
        array_to_string(list_sort(list(DISTINCT item_id::VARCHAR)), ',') AS items
    FROM hits GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(items, '')) AS items_sha256, n_hit IS NOT NULL AS contaminated
FROM worded LEFT JOIN totals USING (id)
WHERE side = 'document'
"""

EMBEDDING_DUPLICATES = """
WITH RECURSIVE comparable AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE list_bool_and([coalesce(isfinite(x), false) FOR x IN embedding]) AND list_bool_or([x != 0 FOR x IN embedding])
),
links AS (
    SELECT one.vec_id, other.vec_id AS partner
    FROM comparable AS one JOIN comparable AS other USING (label)
    WHERE one.vec_id != other.vec_id
        AND CASE WHEN len(one.vector) = len(other.vector)
            THEN list_cosine_similarity(one.vector, other.vector) END >= 0.98
),
reached AS (
    SELECT vec_id, vec_id AS partner FROM embeddings
    UNION
    SELECT reached.vec_id, links.partner FROM reached JOIN links ON links.vec_id = reached.partner
)
SELECT vec_id, (SELECT count(*) FROM links WHERE links.vec_id = reached.vec_id) AS n_links,
    min(partner) AS component_id, vec_id = min(partner) AS kept
FROM reached GROUP BY vec_id
"""
