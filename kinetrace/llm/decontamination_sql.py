"""DuckDB reference query that computes benchmark overlap by comparing every window at every position."""

BENCHMARK_CONTAMINATION_SQL = r"""
WITH texts AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
        UNION ALL SELECT true, item_id, text FROM benchmark)
), windows AS (
    SELECT id::VARCHAR AS item_id, words[at_word : at_word + 9] AS run
    FROM texts, unnest(generate_series(1, greatest(len(words) - 9, 1))) starts(at_word)
    WHERE is_item AND len(words) > 0
), runs AS (
    SELECT id, width, unnest(generate_series(1, len(words))) AS at_word,
        unnest([words[i : i + width - 1] FOR i IN generate_series(1, len(words))]) AS run
    FROM texts, (SELECT DISTINCT len(run) AS width FROM windows) WHERE NOT is_item
), hits AS (
    SELECT id, count(DISTINCT word_no) AS n_hit, list_sort(list(DISTINCT item_id)) AS items
    FROM runs JOIN windows USING (run), unnest(range(at_word, at_word + len(run))) covered(word_no)
    GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(hits.n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, items IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (id) WHERE NOT is_item
"""
