"""DuckDB SQL reference queries for the training set jobs."""

from kinetrace.plans.cleaning_sql import LABELLED_CELLS

_SPLIT_CELLS = f"""
SELECT * REPLACE (coalesce(value, 0) AS value),
    CASE WHEN game = 'fast' THEN 'fast' WHEN dense_rank() OVER minutes <= 8 THEN 'train'
         WHEN dense_rank() OVER minutes <= 10 THEN 'test' ELSE 'unused' END AS split
FROM ({LABELLED_CELLS}) WINDOW minutes AS (PARTITION BY modality, game ORDER BY minute_no)
"""

# All feature vectors in long format, one row per element.
VECTOR_CELLS = f"SELECT * FROM ({_SPLIT_CELLS}) WHERE slow_keeps"

_VECTORS = f"""
SELECT modality, row_id, label, minute_no, split, list(value ORDER BY feature) AS features
FROM ({VECTOR_CELLS}) GROUP BY ALL
"""

MOVEMENT_VECTORS_SQL = (
    f"SELECT * EXCLUDE (modality) FROM ({_VECTORS}) WHERE modality = 'movement'"
)

TRAFFIC_VECTORS_SQL = (
    f"SELECT * EXCLUDE (modality) FROM ({_VECTORS}) WHERE modality = 'traffic'"
)

SPLIT_SHAPES_SQL = f"""
WITH vectors AS (
    SELECT *, bool_or(split = 'train') OVER (PARTITION BY modality, label) AS is_seen FROM ({_VECTORS})
), splits AS (
    SELECT modality, max(len(features))::INT AS feature_count,
        unnest(['train', 'test', 'unused', 'fast']) AS split
    FROM vectors GROUP BY modality
)
SELECT modality, split, count(row_id) AS row_count, feature_count, count(DISTINCT label) AS label_count,
    count(DISTINCT label) FILTER (NOT is_seen) AS unseen_labels,
    min(minute_no) AS first_minute, max(minute_no) AS last_minute
FROM splits LEFT JOIN vectors USING (modality, split) GROUP BY modality, split, feature_count
"""

TRAIN_SCALED_TRAFFIC_SQL = f"""
SELECT row_id, split, feature, (number - low) / (high - low) AS value,
    coalesce(number NOT BETWEEN low AND high, false) AS out_of_range
FROM (
    SELECT *, min(number) FILTER (split = 'train') OVER (PARTITION BY feature) AS low,
        max(number) FILTER (split = 'train') OVER (PARTITION BY feature) AS high
    FROM ({_SPLIT_CELLS}) WHERE modality = 'traffic'
) WHERE low < high
"""

FEATURE_SEPARABILITY_SQL = f"""
WITH centred AS (
    SELECT *, avg(value) OVER own AS own_mean, min(value) OVER own < max(value) OVER own AS varies_within,
        avg(value) OVER (PARTITION BY modality, feature) AS overall_mean
    FROM ({VECTOR_CELLS}) WHERE split = 'train' WINDOW own AS (PARTITION BY modality, feature, label)
), summed AS (
    SELECT modality, feature, count(*) AS n, count(DISTINCT label) AS k,
        sum((own_mean - overall_mean) ** 2) AS b, sum((value - own_mean) ** 2) AS w,
        min(value) < max(value) AS varies, bool_or(varies_within) AS varies_within
    FROM centred GROUP BY ALL
)
SELECT modality, feature, CASE WHEN varies THEN b / (b + w) END AS between_share,
    CASE WHEN k > 1 AND varies_within THEN (b / (k - 1)) / (w / (n - k)) END AS f_score
FROM summed
"""

LINKED_SUBJECTS_SQL = f"""
WITH profiles AS (
    SELECT split, label, feature, avg(value) AS mean
    FROM ({VECTOR_CELLS}) WHERE modality = 'movement' GROUP BY ALL
), distances AS (
    SELECT fast.label, slow.label AS other, sqrt(sum((fast.mean - slow.mean) ** 2)) AS distance
    FROM profiles fast JOIN profiles slow USING (feature)
    WHERE fast.split = 'fast' AND slow.split = 'train' GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY label ORDER BY distance, other) AS place FROM distances
)
SELECT label, arg_min(other, place) AS nearest_label, min(distance) AS nearest_distance,
    (min(place) FILTER (other = label))::INT AS own_rank,
    min(distance) FILTER (other = label) AS own_distance, arg_min(other, place) = label AS is_linked
FROM ranked GROUP BY label
"""
