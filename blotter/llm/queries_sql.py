"""DuckDB versions of the corpus queries that can be expressed in SQL."""

NEAR_DUPLICATE_COMPONENTS = r"""
WITH RECURSIVE texts AS (
    SELECT doc_id,
           regexp_extract_all(
               translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id,
           unnest([array_to_string(words[start : start + 4], ' ')
                   FOR start IN generate_series(1, greatest(len(words) - 4, 1))]) AS shingle
    FROM texts WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), links AS MATERIALIZED (
    SELECT doc_id, other_id
    FROM (SELECT doc_id, other_id, count(*) AS common
          FROM shingles JOIN shingles AS other (other_id, shingle) USING (shingle)
          WHERE doc_id <> other_id GROUP BY doc_id, other_id)
    JOIN sizes USING (doc_id) JOIN sizes AS other (other_id, other_size) USING (other_id)
    WHERE 100 * common >= 75 * (n_shingles + other_size - common)
), reach AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION
    SELECT other_id, reached FROM reach JOIN links USING (doc_id) WHERE reached < other_id
)
SELECT doc_id, n_shingles,
       (SELECT min(reached) FROM reach WHERE reach.doc_id = sizes.doc_id) AS component_id,
       (SELECT count(*) FROM links WHERE links.doc_id = sizes.doc_id) AS n_links
FROM sizes
"""
