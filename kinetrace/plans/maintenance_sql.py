"""DuckDB SQL reference queries for the final tables of the maintenance jobs."""

from kinetrace.functions.statistics import STATISTICS
from kinetrace.plans.features_sql import TRAFFIC_FEATURES_SQL, bucketed_sql
from kinetrace.plans.ingest_sql import PARSED_UPLOADS

UPLOADED_FEATURES_SQL = f"""
WITH {PARSED_UPLOADS}
SELECT file_path, upload_id, bucket_no, channel, {", ".join(STATISTICS)}
FROM channel_statistics JOIN files USING (file_path)
"""

_FLAGGED_PACKETS = bucketed_sql("""
    SELECT DISTINCT recording_id, seq, time_s,
        min(logged_at) OVER (PARTITION BY recording_id ORDER BY seq DESC) < logged_at AS is_late
    FROM traffic_packets""")

MERGED_TRAFFIC_FEATURES_SQL = f"""
SELECT recording_id, bucket_no, minute_no, game, subject, late_packets, inserted,
    features.* EXCLUDE (recording_id, bucket_no, minute_no, game, subject)
FROM ({TRAFFIC_FEATURES_SQL}) features JOIN (
    SELECT recording_id, bucket_no, count(*) FILTER (is_late) AS late_packets, bool_and(is_late) AS inserted
    FROM ({_FLAGGED_PACKETS}) GROUP BY ALL
) USING (recording_id, bucket_no)
"""
