"""DuckDB reference queries for the cleaning jobs."""

from kinetrace.plans.profiles_sql import FEATURE_CELLS, LABELS_SQL

# Cleaned slow and fast values in long format, flagged by whether the feature is retained for the slow game.
_CLEANED_CELLS = f"""
WITH fitted AS (
    SELECT *,
        coalesce(min(number) OVER g < max(number) OVER g, min(text) OVER g < max(text) OVER g, false) AS varies,
        CASE WHEN is_text THEN dense_rank() OVER (g ORDER BY coalesce(text, 'nan')) - 1
             ELSE (number - min(number) OVER g) / (max(number) OVER g - min(number) OVER g) END AS scaled
    FROM ({FEATURE_CELLS}) WHERE game IN ('slow', 'fast')
    WINDOW g AS (PARTITION BY modality, game, feature)
)
SELECT *, CASE WHEN varies THEN scaled ELSE 0 END AS value,
    bool_or(varies) FILTER (game = 'slow') OVER (PARTITION BY modality, feature) AS slow_keeps
FROM fitted
"""

LABELLED_CELLS = f"""
SELECT * FROM ({_CLEANED_CELLS}) JOIN ({LABELS_SQL}) ON subject = string_split(id_path, '/')[5]
"""

CLEANED_MOVEMENT_SQL = f"""
SELECT row_id, game, label, minute_no, feature, value
FROM ({LABELLED_CELLS}) WHERE modality = 'movement' AND slow_keeps
"""

CLEANED_TRAFFIC_SQL = f"""
SELECT row_id, game, label, minute_no, feature, value
FROM ({LABELLED_CELLS}) WHERE modality = 'traffic' AND slow_keeps
"""

PREPROCESSED_TABLES_SQL = f"""
SELECT replace(modality, 'movement', 'mov') || '_' || game AS dataset, row_id,
    (dense_rank() OVER (PARTITION BY modality, game ORDER BY coalesce(id_path, 'nan')) - 1)::INT AS id_code,
    minute_no, feature, value
FROM ({_CLEANED_CELLS}) WHERE coalesce(slow_keeps, varies)
"""
