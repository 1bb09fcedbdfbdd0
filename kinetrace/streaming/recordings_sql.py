"""DuckDB SQL queries that compute the final state of the sample and upload streams."""

from kinetrace.plans.features_sql import bucketed_sql
from kinetrace.plans.ingest_sql import PARSED_UPLOADS

TRAFFIC_BUCKETS_SQL = f"""
SELECT recording_id, bucket_no, count(*) AS packets,
    count(*) FILTER (lower(direction) = 'dl') AS direction_count_dl,
    count(*) FILTER (lower(direction) = 'ul') AS direction_count_ul,
    sum(size)::BIGINT AS size_sum, min(size) AS size_min, max(size) AS size_max,
    avg(size) AS size_mean, stddev_samp(size) AS size_std
FROM ({bucketed_sql("SELECT DISTINCT ON (recording_id, seq) * FROM traffic_packets")})
GROUP BY ALL
"""

UPLOAD_STATUS_SQL = f"""
WITH {PARSED_UPLOADS}
SELECT file_path, upload_id, versions, coalesce(file_reason, 'ingested') AS status,
    count(seq) - count(reason) AS samples, count(reason) AS rejected_lines
FROM files LEFT JOIN verdicts USING (file_path, upload_id) GROUP BY ALL
"""
