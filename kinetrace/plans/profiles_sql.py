"""DuckDB SQL reference queries for the feature table profiling reports."""

from kinetrace.study import MODALITIES

LABELS_SQL = "SELECT subject, (row_number() OVER (ORDER BY subject) - 1)::INT AS label FROM participants"


def _cells_sql(modality: str, table: str) -> str:
    keys = "row_id, game, id_path AS path, time_interval AS minute_no"
    return f"""
    SELECT '{modality}' AS modality, row_id, game, path AS id_path, minute_no, column_name,
        CASE WHEN isfinite(cell) THEN cell END AS number, NULL::VARCHAR AS text, false AS is_text
    FROM (SELECT {keys}, COLUMNS(lambda c: c NOT IN ('row_id', 'game', 'id_path')
                                           AND NOT suffix(c, '_mode'))::DOUBLE FROM {table})
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (row_id, game, path, minute_no))))
    UNION ALL
    SELECT '{modality}', row_id, game, path, minute_no, column_name, NULL, cell, true
    FROM (SELECT {keys}, COLUMNS(lambda c: c = 'id_path' OR suffix(c, '_mode')) FROM {table})
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (row_id, game, path, minute_no))))
    """


# Both stats tables unpivoted to one row per cell. FEATURE_CELLS keeps only the feature columns.
STAT_CELLS = " UNION ALL ".join(
    _cells_sql(modality.name, modality.stats_table) for modality in MODALITIES
)
FEATURE_CELLS = f"""
SELECT * RENAME (column_name AS feature) FROM ({STAT_CELLS})
WHERE column_name NOT IN ('id_path', 'time_interval')
"""

CONSTANT_COLUMNS_SQL = f"""
SELECT modality, game, column_name, count(*) AS row_count, 100 / count(*) AS variability_pct
FROM ({STAT_CELLS}) GROUP BY ALL HAVING count(DISTINCT number) + count(DISTINCT text) = 1
"""

MISSING_VALUES_SQL = f"""
WITH counted AS (
    SELECT modality, game, column_name, count(*) AS n, count(*) - count(number) - count(text) AS missing_count
    FROM ({STAT_CELLS}) GROUP BY ALL
), divided AS (
    SELECT *, 1000 * missing_count // n AS tenths, 2 * (1000 * missing_count % n) AS rest
    FROM counted WHERE missing_count > 0
)
SELECT modality, game, column_name, missing_count, missing_count / n AS missing_ratio,
    (tenths + (rest > n OR (rest = n AND tenths % 2 = 1))::INT) / 10 AS missing_pct,
    (row_number() OVER (PARTITION BY modality, game ORDER BY missing_count DESC, column_name))::INT AS place
FROM divided
"""

COLUMN_ALIGNMENT_SQL = f"""
WITH ranges AS (
    SELECT modality, feature,
        count(DISTINCT number) FILTER (game = 'slow') + count(DISTINCT text) FILTER (game = 'slow') > 1 AS in_slow,
        count(DISTINCT number) FILTER (game = 'fast') + count(DISTINCT text) FILTER (game = 'fast') > 1 AS in_fast,
        min(number) FILTER (game = 'slow') AS slow_min, max(number) FILTER (game = 'slow') AS slow_max,
        min(number) FILTER (game = 'fast') AS fast_min, max(number) FILTER (game = 'fast') AS fast_max
    FROM ({FEATURE_CELLS}) GROUP BY ALL
)
SELECT modality, feature,
    CASE WHEN in_slow AND in_fast THEN 'kept' WHEN in_slow THEN 'zero_filled'
         WHEN in_fast THEN 'dropped_from_fast' ELSE 'dropped' END AS outcome,
    CASE WHEN in_slow THEN rank() OVER (PARTITION BY modality, in_slow ORDER BY feature) - 1 END::INT AS column_no,
    slow_min, slow_max, fast_min, fast_max
FROM ranges
"""

SUBJECT_LABELS_SQL = f"""
WITH paths AS (
    SELECT modality, id_path, string_split(id_path, '/')[5] AS segment, count(*) AS row_count
    FROM (SELECT 'movement' AS modality, id_path FROM movement_stats
          UNION ALL SELECT 'traffic', id_path FROM traffic_stats)
    GROUP BY ALL
)
SELECT modality, id_path, segment, label,
    CASE WHEN id_path IS NULL THEN 'no_path' WHEN segment IS NULL THEN 'short_path'
         WHEN label IS NULL THEN 'unknown_subject' ELSE 'labelled' END AS status,
    row_count
FROM paths LEFT JOIN ({LABELS_SQL}) ON subject = segment
"""

FEATURE_SHIFT_SQL = f"""
WITH sided AS (
    SELECT modality, feature, number,
        CASE WHEN game = 'slow' THEN number END AS slow, CASE WHEN game = 'fast' THEN number END AS fast
    FROM ({FEATURE_CELLS}) WHERE NOT is_text
), compared AS (
    SELECT *,
        abs(count(slow) OVER upto / nullif(count(slow) OVER whole, 0)
            - count(fast) OVER upto / nullif(count(fast) OVER whole, 0)) AS gap,
        fast NOT BETWEEN min(slow) OVER whole AND max(slow) OVER whole AS is_outside
    FROM sided
    WINDOW whole AS (PARTITION BY modality, feature), upto AS (PARTITION BY modality, feature ORDER BY number)
)
SELECT modality, feature, count(slow) AS slow_count, count(fast) AS fast_count,
    avg(slow) AS slow_mean, avg(fast) AS fast_mean, max(gap) AS ks_distance,
    avg(is_outside::INT) AS outside_share
FROM compared GROUP BY ALL
"""

FEATURE_CORRELATIONS_SQL = f"""
WITH cells AS (FROM ({FEATURE_CELLS}) WHERE modality = 'movement' AND NOT is_text), pairs AS (
    SELECT a.game, a.feature AS feature_a, b.feature AS feature_b,
        a.number + 0 * b.number AS x, b.number + 0 * a.number AS y
    FROM cells a JOIN cells b ON a.row_id = b.row_id AND a.feature < b.feature
)
SELECT game, feature_a, feature_b, count(x) AS pair_count,
    CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation
FROM pairs GROUP BY ALL
"""
