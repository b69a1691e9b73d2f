"""Brute-force DuckDB reference queries for the corpus jobs whose results are fully determined by their input."""

_COMPONENTS_CTE = """
reach(node, other) AS (
    SELECT a, a FROM links UNION SELECT reach.node, links.b FROM reach JOIN links ON reach.other = links.a
),
components AS (SELECT node, min(other) AS component FROM reach GROUP BY node)"""

EMBEDDING_DUPLICATES = f"""
WITH RECURSIVE comparable AS (
    SELECT vec_id, embedding::DOUBLE[] AS v FROM embeddings
    WHERE list_bool_and([coalesce(isfinite(x), false) FOR x IN embedding]) AND list_bool_or([x != 0 FOR x IN embedding])
),
links AS (
    SELECT l.vec_id AS a, r.vec_id AS b FROM comparable l JOIN comparable r ON l.vec_id != r.vec_id
    WHERE CASE WHEN len(l.v) = len(r.v) THEN list_cosine_similarity(l.v, r.v) END >= 0.9
),{_COMPONENTS_CTE}
SELECT vec_id, (SELECT count(*) FROM links WHERE a = vec_id) AS n_links,
    coalesce(component, vec_id) AS component_id, vec_id = coalesce(component, vec_id) AS kept
FROM embeddings LEFT JOIN components ON vec_id = node
"""

NEAR_DUPLICATES = rf"""
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS w
    FROM documents
),
shingles AS (
    SELECT DISTINCT doc_id, unnest([array_to_string(w[i:i + 4], ' ') FOR i IN range(1, greatest(len(w) - 3, 2))]) AS s
    FROM words WHERE len(w) > 0
),
sizes AS (SELECT doc_id, count(*) AS n FROM shingles GROUP BY doc_id),
shared AS (SELECT l.doc_id AS a, r.doc_id AS b, count(*) AS k FROM shingles l JOIN shingles r USING (s) GROUP BY ALL),
links AS (
    SELECT a, b FROM shared JOIN sizes l ON a = l.doc_id JOIN sizes r ON b = r.doc_id
    WHERE 100 * k >= 80 * (l.n + r.n - k)
),{_COMPONENTS_CTE}
SELECT doc_id, coalesce(n, 0) AS n_shingles, coalesce(component, doc_id) AS component_id
FROM documents LEFT JOIN sizes USING (doc_id) LEFT JOIN components ON doc_id = node
"""
