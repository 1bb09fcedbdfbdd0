"""DuckDB SQL reference queries for the catalog jobs."""

from kinetrace.study import MODALITIES

# Columns derived from ``file_path``, for use in a SELECT list.
PATH_FIELDS = """
    CASE WHEN contains(file_path, '_movement.csv') = contains(file_path, '_traffic.csv') THEN NULL
         WHEN contains(file_path, '_movement.csv') THEN 'movement' ELSE 'traffic' END AS modality,
    CASE WHEN contains(file_path, 'slow') = contains(file_path, 'fast') THEN NULL
         WHEN contains(file_path, 'slow') THEN 'slow' ELSE 'fast' END AS game,
    nullif(regexp_extract(file_path, 'group[0-9]+_order[0-9]+_user[0-9]+'), '') AS subject
"""

CORPUS_CATALOG_SQL = f"""
SELECT *,
    CASE WHEN NOT contains(file_path, '_movement.csv') AND NOT contains(file_path, '_traffic.csv')
             THEN 'ignored'
         WHEN modality IS NULL OR (contains(file_path, 'slow') AND contains(file_path, 'fast'))
             THEN 'ambiguous'
         WHEN game IS NULL THEN 'no_game'
         ELSE 'accepted' END AS status
FROM (SELECT file_id, file_path, {PATH_FIELDS} FROM corpus_files)
"""

ACCEPTED_FILES_SQL = f"""
SELECT file_id AS recording_id, file_path, modality, game, subject
FROM ({CORPUS_CATALOG_SQL}) WHERE status = 'accepted'
"""

_SAMPLE_TIMES = " UNION ALL ".join(
    f"SELECT '{modality.name}' AS modality, recording_id, seq, "
    f"CASE WHEN isfinite(time_s) THEN time_s END AS time_s FROM {modality.sample_table}"
    for modality in MODALITIES
)

CORPUS_COVERAGE_SQL = f"""
WITH usable AS (
    SELECT DISTINCT modality, recording_id, seq, trunc(time_s / 10) + 0 AS bucket_no
    FROM ({_SAMPLE_TIMES}) WHERE trunc(time_s / 10) BETWEEN 0 AND 59
), expected AS (
    SELECT subject, modality, unnest(['slow', 'fast']) AS game
    FROM (SELECT subject, unnest(['movement', 'traffic']) AS modality FROM participants)
)
SELECT subject, modality, game,
    count(DISTINCT recording_id) AS recordings,
    count(recording_id) FILTER (seq IS NULL) AS empty_recordings,
    count(seq) AS samples,
    count(DISTINCT (recording_id, bucket_no::INT)) FILTER (seq IS NOT NULL) AS buckets,
    count(DISTINCT bucket_no::INT // 6)::INT AS minutes_covered,
    count(DISTINCT bucket_no::INT // 6) = 10 AS is_complete
FROM expected
LEFT JOIN ({ACCEPTED_FILES_SQL}) USING (subject, modality, game)
LEFT JOIN usable USING (modality, recording_id)
GROUP BY subject, modality, game
"""

RECORDING_QUALITY_SQL = f"""
WITH lines AS (
    SELECT modality, recording_id, seq, time_s, count(*) AS copies FROM ({_SAMPLE_TIMES}) GROUP BY ALL
), steps AS (
    SELECT *,
        time_s - lag(time_s IGNORE NULLS)
            OVER (PARTITION BY modality, recording_id ORDER BY seq) AS line_step,
        time_s - lag(time_s) OVER (PARTITION BY modality, recording_id ORDER BY time_s) AS time_step
    FROM lines
)
SELECT modality, recording_id,
    sum(copies)::BIGINT AS stored_rows,
    sum(copies - 1)::BIGINT AS repeated_rows,
    count(*) - count(time_s) AS untimed_rows,
    count(*) FILTER (line_step < 0) AS backward_steps,
    count(time_s) - count(DISTINCT time_s) AS zero_steps,
    max(time_step) AS longest_gap_s,
    count(*) FILTER (time_s <= -10 OR time_s >= 600) AS outside_horizon
FROM steps GROUP BY modality, recording_id
"""
