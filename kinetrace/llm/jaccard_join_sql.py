"""Reference DuckDB SQL that finds near-duplicate components by counting the shared shingles of every pair."""

NEAR_DUPLICATE_LINK_COUNTS_SQL = r"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), sets AS (
    SELECT doc_id, list_distinct([
        array_to_string(words[i : i + 4], ' ') FOR i IN generate_series(1, greatest(len(words) - 4, sign(len(words))))
    ]) AS shingles
    FROM texts
), members AS (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS MATERIALIZED (
    SELECT one.doc_id AS near_id, other.doc_id AS far_id
    FROM members one JOIN members other ON one.shingle = other.shingle AND one.doc_id <> other.doc_id
    GROUP BY one.doc_id, other.doc_id, one.size, other.size
    HAVING 100 * count(*) >= 75 * (one.size + other.size - count(*))
), reached(doc_id, other_id) AS (
    SELECT doc_id, doc_id FROM sets
    UNION SELECT doc_id, far_id FROM reached JOIN links ON near_id = other_id
), degrees AS (
    SELECT near_id AS doc_id, count(DISTINCT far_id) AS partners FROM links GROUP BY near_id
)
SELECT doc_id, any_value(len(shingles)) AS n_shingles, min(other_id) AS component_id,
    coalesce(any_value(partners), 0) AS n_links
FROM sets JOIN reached USING (doc_id) LEFT JOIN degrees USING (doc_id) GROUP BY doc_id
"""

NEAR_DUPLICATE_COMPONENTS_SQL = (
    f"SELECT doc_id, n_shingles, component_id FROM ({NEAR_DUPLICATE_LINK_COUNTS_SQL})"
)
