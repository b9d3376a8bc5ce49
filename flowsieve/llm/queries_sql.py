"""Brute-force DuckDB SQL reference implementations of the two near-duplicate queries."""

_WORDS = r"""
    regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'
    )
"""

DOCUMENT_DUPLICATES = f"""
WITH RECURSIVE
texts AS (SELECT doc_id, {_WORDS} AS words FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, unnest(list_transform(
        range(1, greatest(len(words) - 2, 2)), lambda i: array_to_string(words[i:i + 3], ' ')
    )) AS shingle
    FROM texts WHERE len(words) > 0
),
sizes AS (SELECT doc_id, count(*) AS size FROM shingles GROUP BY doc_id),
common AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
),
links AS (
    SELECT one, other FROM common JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared >= 80 * (a.size + b.size - shared)
),
reach(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, other FROM reach JOIN links ON one = reached
)
SELECT doc_id, coalesce(size, 0) AS n_shingles, min(reached) AS component_id,
       doc_id = min(reached) AS kept
FROM reach LEFT JOIN sizes USING (doc_id) GROUP BY doc_id, size
"""

EMBEDDING_DUPLICATES = """
WITH RECURSIVE
vectors AS MATERIALIZED (
    SELECT vec_id, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
      AND len(list_filter(embedding, lambda x: x <> 0)) > 0
),
links AS (
    SELECT a.vec_id AS one, b.vec_id AS other FROM vectors a JOIN vectors b ON a.vec_id <> b.vec_id
    WHERE CASE WHEN len(a.vector) = len(b.vector)
          THEN list_cosine_similarity(a.vector, b.vector) >= 0.95 END
),
reach(vec_id, reached) AS (
    SELECT vec_id, vec_id FROM embeddings
    UNION SELECT vec_id, other FROM reach JOIN links ON one = reached
)
SELECT vec_id, (SELECT count(*) FROM links WHERE one = vec_id) AS n_links,
       min(reached) AS component_id, vec_id = min(reached) AS kept
FROM reach GROUP BY vec_id
"""
