"""Brute-force DuckDB reference implementations of the corpus queries that can be expressed in SQL."""

EXACT_DUPLICATES_SQL = r"""
WITH texts AS (
    SELECT doc_id, length(coalesce(text, '')) AS n_code_points,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content
    FROM documents
)
SELECT doc_id, first(doc_id) OVER by_claim AS keep_id, count(*) OVER (PARTITION BY content) AS group_size,
       row_number() OVER by_claim = 1 AS kept, sha256(content) AS text_sha256
FROM texts
WINDOW by_claim AS (PARTITION BY content ORDER BY n_code_points DESC, doc_id)
"""

_SHINGLE_GROUPS_TEMPLATE = r"""
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id,
           unnest([array_to_string(words[i : i + 3], ' ') FOR i IN range(1, greatest(len(words) - 2, 2))]) AS shingle
    FROM words WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(*) AS size FROM shingles GROUP BY doc_id
), shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS overlap
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
), links AS MATERIALIZED (
    SELECT one, other FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * overlap >= {percent} * (a.size + b.size - overlap)
), reachable(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, links.other FROM reachable JOIN links ON links.one = reachable.other
)
SELECT doc_id, coalesce(size, 0) AS n_shingles, min(other) AS component_id
FROM reachable LEFT JOIN sizes USING (doc_id) GROUP BY ALL
"""

JACCARD_GROUPS_SQL = _SHINGLE_GROUPS_TEMPLATE.format(percent=85)

NEAR_DUPLICATE_GROUPS_SQL = f"SELECT *, doc_id = component_id AS kept FROM ({_SHINGLE_GROUPS_TEMPLATE.format(percent=80)})"

TOP_INNER_PRODUCTS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(1024 * x::DOUBLE) FOR x IN embedding] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON c.vec_id != q.vec_id WHERE q.vec_id % 100 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank, vec_id, score
FROM scores QUALIFY rank <= 10
"""
