"""DuckDB reference queries for the corpus jobs whose results can be expressed in SQL."""

EXACT_DUPLICATES = r"""
    WITH normalised AS (
        SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS text FROM documents)
    SELECT doc_id, min(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size,
        row_number() OVER (equal ORDER BY doc_id NULLS LAST) = 1 AS kept, sha256(text) AS text_sha256
    FROM normalised WINDOW equal AS (PARTITION BY text)"""

ARCHIVED_PAGES = """
    WITH payloads AS (SELECT page_id, coalesce(html, '') AS payload FROM pages),
    compared AS (
        SELECT *, max(page_id) OVER (PARTITION BY payload) AS largest,
            strlen(payload) >= 1000 AND page_id IS DISTINCT FROM largest AS revisits
        FROM payloads)
    SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
        if(revisits, 'revisit', 'response') AS record_type, if(revisits, largest, NULL) AS refers_to
    FROM compared"""

NEAREST_EMBEDDINGS = """
    WITH vectors AS (
        SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector FROM embeddings
        WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)),
    scores AS (
        SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.vector, c.vector)::BIGINT AS score
        FROM vectors q JOIN vectors c ON q.vec_id != c.vec_id WHERE q.vec_id % 50 = 0)
    SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
    FROM scores QUALIFY rank <= 5"""
