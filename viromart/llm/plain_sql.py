"""Brute-force DuckDB reference queries for validating SQL-expressible results on small tables."""

NEAR_DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), word_pairs AS (
    SELECT doc_id, unnest(words[1:greatest(len(words) - 1, 1)]) AS word, unnest(words[2:]) AS next
    FROM worded
), shingles AS (
    SELECT DISTINCT doc_id, concat_ws(' ', word, next) AS shingle FROM word_pairs
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM (SELECT DISTINCT doc_id FROM documents) LEFT JOIN shingles USING (doc_id)
    GROUP BY doc_id
), shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
    FROM shingles a JOIN shingles b USING (shingle)
    GROUP BY ALL
), links AS (
    SELECT one, other
    FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * common >= 80 * (a.n_shingles + b.n_shingles - common)
), reachable(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM sizes
    UNION
    SELECT doc_id, other FROM reachable JOIN links ON one = reached
)
SELECT doc_id, n_shingles, min(reached) AS component_id, min(reached) = doc_id AS kept
FROM reachable JOIN sizes USING (doc_id)
GROUP BY doc_id, n_shingles
"""

QUANTIZED_TOP_MATCHES_SQL = """
WITH components AS (
    SELECT vec_id, generate_subscripts(embedding, 1) AS dimension, unnest(embedding) AS x
    FROM embeddings
), usable AS (
    SELECT vec_id FROM components GROUP BY vec_id HAVING bool_and(coalesce(isfinite(x), false))
), quantized AS (
    SELECT vec_id, dimension, TRY_CAST(floor(256 * x::DOUBLE) AS BIGINT) AS x
    FROM components JOIN usable USING (vec_id)
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, sum(q.x * c.x)::BIGINT AS score
    FROM quantized q JOIN quantized c USING (dimension)
    WHERE q.vec_id % 50 = 0 AND q.vec_id <> c.vec_id
    GROUP BY ALL
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
    vec_id, score
FROM scores
QUALIFY rank <= 5
"""
