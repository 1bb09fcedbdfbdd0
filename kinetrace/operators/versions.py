"""Track the latest upload of each path across batches.

Rows derived from an upload carry its ``upload_id``, and readers filter to the latest versions.
A new version therefore replaces all rows for its path, even if it produces no rows itself.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from kinetrace.functions.paths import is_recording
from kinetrace.sources.batch_log import Batch, BatchLog


def record_uploads(batch: Batch, uploads: DataFrame) -> DataFrame:
    """Record uploads not seen in earlier batches; return those that are now the latest for their path."""
    incoming_df = uploads.where(is_recording(col("file_path"))).select(
        "upload_id", "file_path", "uploaded_at"
    )
    if batch.earlier:
        incoming_df = incoming_df.join(batch.read("uploads"), "upload_id", "left_anti")
    new_df = batch.write("uploads", incoming_df)
    versions_df = batch.read("uploads").join(new_df, "file_path", "left_semi")
    latest_df = latest_versions(versions_df).where(col("batch_no") == batch.number)
    return uploads.join(latest_df.select("upload_id"), "upload_id", "left_semi")


def latest_versions(uploads: DataFrame) -> DataFrame:
    """Return the number of ``versions`` per path, with the ``upload_id`` and ``batch_no`` of the latest."""
    latest = F.max(struct("uploaded_at", "upload_id", "batch_no")).alias("newest")
    per_path_df = uploads.groupBy("file_path").agg(latest, count("*").alias("versions"))
    return per_path_df.select(
        "file_path", "newest.upload_id", "versions", "newest.batch_no"
    )


def current_rows(batch_log: BatchLog, table: str) -> DataFrame:
    """Return the rows of ``table`` that come from the latest version of their path."""
    df = batch_log.read(table).drop("batch_no")
    latest_df = latest_versions(batch_log.read("uploads")).select("upload_id")
    return df.join(latest_df, "upload_id", "left_semi").select(*df.columns)
