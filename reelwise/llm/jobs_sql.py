"""DuckDB reference queries for the corpus jobs that can be fully expressed in SQL."""

ARCHIVE_RECORDS_SQL = """
    WITH payloads AS (
        SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha1(coalesce(html, '')) AS payload_digest
        FROM pages),
    resolved AS (
        SELECT *, CASE WHEN payload_bytes >= 1000
                       THEN nullif(max(page_id) OVER (PARTITION BY payload_digest), page_id) END AS refers_to
        FROM payloads)
    SELECT page_id, payload_bytes, payload_digest,
           CASE WHEN refers_to IS NULL THEN 'response' ELSE 'revisit' END AS record_type, refers_to
    FROM resolved
"""

HIGHEST_INNER_PRODUCTS_SQL = """
    WITH vectors AS (
        SELECT vec_id, [floor(256 * CAST(x AS double)) FOR x IN embedding] AS vector
        FROM embeddings WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)),
    scored AS (
        SELECT q.vec_id AS query_id, c.vec_id, CAST(list_dot_product(q.vector, c.vector) AS bigint) AS score
        FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id WHERE q.vec_id % 50 = 0)
    SELECT query_id, CAST(row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS int) AS rank,
           vec_id, score
    FROM scored QUALIFY rank <= 5
"""

NEAR_DUPLICATE_COMPONENTS_SQL = r"""
    WITH RECURSIVE words AS (
        SELECT doc_id, regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS w
        FROM documents),
    places AS (SELECT doc_id, len(w) AS n, unnest(w) AS word, generate_subscripts(w, 1) AS place FROM words),
    shingles AS (
        SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word, 1) OVER text, lead(word, 2) OVER text) AS shingle
        FROM places WINDOW text AS (PARTITION BY doc_id ORDER BY place) QUALIFY place <= greatest(n - 2, 1)),
    sizes AS (SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
    common AS (
        SELECT a.doc_id AS a, b.doc_id AS b, count(*) AS n
        FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL),
    links AS MATERIALIZED (
        SELECT a, b FROM common JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
        WHERE 100 * common.n >= 85 * (x.n + y.n - common.n)),
    reached AS (
        SELECT doc_id, doc_id AS other FROM documents
        UNION SELECT doc_id, b FROM reached JOIN links ON other = a)
    SELECT doc_id, n AS n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
    FROM reached JOIN sizes USING (doc_id) GROUP BY doc_id, n
"""
