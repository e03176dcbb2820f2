"""DuckDB reference queries that define the expected results, where expressible in SQL."""

WARC_ROUND_TRIP = """
WITH payloads AS (SELECT page_id, coalesce(html, '') AS payload FROM pages),
originals AS (
    SELECT *,
        CASE WHEN strlen(payload) >= 1000
            THEN nullif(max(page_id) OVER (PARTITION BY payload), page_id) END AS refers_to
    FROM payloads
)
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
    CASE WHEN refers_to IS NULL THEN 'response' ELSE 'revisit' END AS record_type, refers_to
FROM originals
"""

_FINITE_VECTORS = """
SELECT vec_id, label, embedding::DOUBLE[] AS vector
FROM embeddings
WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
"""

EMBEDDING_DUPLICATES = f"""
WITH RECURSIVE finite AS MATERIALIZED ({_FINITE_VECTORS}),
directed AS MATERIALIZED (SELECT * FROM finite WHERE list_dot_product(vector, vector) > 0),
links AS MATERIALIZED (
    SELECT a.vec_id, b.vec_id AS other
    FROM directed a JOIN directed b ON a.label = b.label AND len(a.vector) = len(b.vector)
    WHERE a.vec_id <> b.vec_id AND list_cosine_similarity(a.vector, b.vector) >= 0.98
),
reach AS (
    SELECT vec_id, vec_id AS reached FROM embeddings
    UNION
    SELECT reach.vec_id, links.other FROM reach JOIN links ON links.vec_id = reach.reached
)
SELECT vec_id, (SELECT count(*) FROM links WHERE links.vec_id = reach.vec_id) AS n_links,
    min(reached) AS component_id, min(reached) = vec_id AS kept
FROM reach
GROUP BY vec_id
"""

NEAREST_VECTORS = f"""
WITH whole AS MATERIALIZED (
    SELECT vec_id, list_transform(vector, lambda x: floor(256 * x)) AS vector
    FROM ({_FINITE_VECTORS})
),
scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.vector, c.vector)::BIGINT AS score
    FROM whole q JOIN whole c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id,
    row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank,
    vec_id, score
FROM scored
QUALIFY rank <= 5
"""
