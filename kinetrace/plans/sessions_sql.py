"""DuckDB SQL reference query that joins each session's movement and traffic buckets."""

from kinetrace.plans.catalog_sql import ACCEPTED_FILES_SQL
from kinetrace.plans.features_sql import (
    MOVEMENT_FEATURES_SQL,
    TRAFFIC_FEATURES_SQL,
    expand_template,
)
from kinetrace.study import DEVICES

SESSION_BUCKETS_SQL = f"""
WITH files AS ({ACCEPTED_FILES_SQL}), pairs AS (
    SELECT m.recording_id AS movement_id, t.recording_id AS traffic_id, m.game, m.subject
    FROM files m JOIN files t ON t.file_path = replace(m.file_path, '_movement.csv', '_traffic.csv')
    WHERE m.modality = 'movement' AND t.modality = 'traffic'
), motion AS (
    SELECT recording_id AS movement_id, bucket_no,
        {expand_template("max(mean) FILTER (channel = '@_speed') AS @_speed_mean", DEVICES)}
    FROM ({MOVEMENT_FEATURES_SQL}) GROUP BY ALL
), traffic AS (
    SELECT movement_id, bucket_no, size_mean, size_rate_mean, direction_count_dl, direction_count_ul
    FROM ({TRAFFIC_FEATURES_SQL}) JOIN pairs ON recording_id = traffic_id
)
SELECT movement_id, traffic_id, bucket_no, game, subject,
    CASE WHEN motion.bucket_no IS NULL THEN 'traffic' WHEN traffic.bucket_no IS NULL THEN 'movement'
         ELSE 'both' END AS present_in,
    {expand_template("@_speed_mean", DEVICES)}, size_mean, size_rate_mean, direction_count_dl, direction_count_ul
FROM motion FULL JOIN traffic USING (movement_id, bucket_no) JOIN pairs USING (movement_id)
"""
