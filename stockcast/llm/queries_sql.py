"""DuckDB reference queries for the SQL-expressible parts of the corpus jobs, excluding sampling and trained models."""

SOURCE_SIZES = r"""
    WITH sized AS (
        SELECT doc_id, source, coalesce(len(regexp_extract_all(text, '[^\x20\x09-\x0D]+')), 0) AS size FROM documents
    )
    SELECT doc_id, size, CAST(sum(size) OVER (PARTITION BY source) AS BIGINT) AS source_size FROM sized
"""

URL_RULE_VERDICTS = """
    WITH parsed AS (
        SELECT page_id,
            translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
            regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
        FROM pages
    ), rules (verdict, host, path) AS (
        VALUES ('allow', 'com', '/'), ('block', 'example.com', '/en/'), ('allow', 'www.example.com', '/en/'),
            ('block', 'net', '/es/'), ('block', 'net', '/fr/')
    )
    SELECT page_id, p.host, p.path, r.host || r.path AS rule, r.verdict
    FROM parsed p LEFT JOIN rules r
        ON (p.host = r.host OR ends_with(p.host, '.' || r.host)) AND starts_with(p.path, r.path)
    QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(r.host || r.path) DESC) = 1
"""

EXACT_NEIGHBOURS = """
    WITH usable AS (
        SELECT vec_id, CAST(embedding AS DOUBLE[]) AS vector FROM embeddings
        WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
            AND len(list_filter(embedding, lambda x: x != 0)) > 0
    ), scored AS (
        SELECT q.vec_id AS query_id, v.vec_id, list_cosine_similarity(q.vector, v.vector) AS score
        FROM usable q JOIN usable v ON len(q.vector) = len(v.vector) AND q.vec_id != v.vec_id
        WHERE q.vec_id % 50 = 0
    )
    SELECT query_id, CAST(row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS INT) AS rank,
        vec_id, score
    FROM scored QUALIFY rank <= 5
"""
