"""DuckDB SQL queries that compute the final state of the summary streams."""

from kinetrace.plans.classifiers_sql import GAUSSIAN_BAYES_SQL
from kinetrace.plans.profiles_sql import FEATURE_CELLS

COLUMN_PROFILE_SQL = f"""
SELECT game, feature, count(*) AS row_count, count(*) - count(number) AS missing_count,
    min(number) AS min_value, max(number) AS max_value, count(DISTINCT number) = 1 AS is_constant
FROM ({FEATURE_CELLS}) WHERE modality = 'traffic' AND NOT is_text GROUP BY ALL
"""

SUBJECT_PROFILES_SQL = f"""
SELECT subject, feature, count(number) AS value_count, avg(number) AS mean, var_pop(number) AS variance
FROM ({FEATURE_CELLS}) JOIN participants ON subject = string_split(id_path, '/')[5]
WHERE modality = 'movement' AND game = 'slow' AND minute_no BETWEEN 1 AND 8 AND NOT is_text
GROUP BY ALL
"""

IDENTIFICATION_TALLY_SQL = f"""
WITH tallies AS (
    SELECT id_path, label, prediction, count(*) AS n
    FROM ({GAUSSIAN_BAYES_SQL}) JOIN movement_stats USING (row_id) WHERE split = 'fast' GROUP BY ALL
)
SELECT id_path, label, sum(n)::BIGINT AS buckets, sum(if(prediction = label, n, 0))::BIGINT AS correct,
    first(prediction ORDER BY n DESC, prediction) AS leading_label, max(n) AS votes
FROM tallies GROUP BY id_path, label
"""
