"""Streaming jobs for raw samples and uploads.

Late rows must not be dropped, so there is no watermark, and Spark's state store would have to retain
every sample indefinitely. History is stored in Parquet instead (see ``operators.revisions``).

Each ``*_sink`` accepts any streaming source. Each ``stream_*`` job replays a stored table through its
sink in arrival order and returns the final state.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, stddev_samp, try_sum, unix_micros

from kinetrace.functions.buckets import UNBOUNDED_BUCKETS, STUDY_BUCKETS
from kinetrace.operators.frames import cached
from kinetrace.operators.parsing import (
    file_outcomes,
    parse_lines,
    rejections,
    typed_samples,
    without_source_text,
)
from kinetrace.operators.revisions import (
    BUCKET,
    record_samples,
    recompute_movement_signals,
    recompute_traffic_signals,
    read_affected_samples,
)
from kinetrace.operators.summaries import summarise
from kinetrace.operators.versions import latest_versions, record_uploads
from kinetrace.plans.catalog import accepted_recordings
from kinetrace.plans.features import (
    PACKET_SIGNALS,
    attach_bucket_metadata,
    direction_counts,
)
from kinetrace.session import map_concurrently
from kinetrace.sources.batch_log import Batch, BatchLog
from kinetrace.sources.csv_corpus import upload_lines
from kinetrace.sources.storage import resolve_output_dir
from kinetrace.sources.tables import read_samples, read_table
from kinetrace.streaming.runner import Sink, read_inbox, replay
from kinetrace.study import MODALITIES, MOVEMENT, TRAFFIC

_PACKET_KEYS = ["recording_id", "seq"]


def traffic_buckets_sink(packets: DataFrame, output_dir: str) -> Sink:
    """Build a sink that upserts packet counts and size statistics for each bucket with new packets."""

    def write_batch(batch: Batch, batch_df: DataFrame) -> None:
        in_range_df = batch_df.withColumn("bucket_no", STUDY_BUCKETS.number()).where(
            STUDY_BUCKETS.inside()
        )
        ledger_entries = record_samples(batch, in_range_df.drop("protocol"), TRAFFIC)
        agg_functions = {
            "sum": try_sum,
            "min": F.min,
            "max": F.max,
            "mean": avg,
            "std": stddev_samp,
        }
        size_aggs = [
            agg_fn("size").alias(f"size_{name}")
            for name, agg_fn in agg_functions.items()
        ]
        affected_buckets = read_affected_samples(batch, ledger_entries).groupBy(*BUCKET)
        batch.write(
            "buckets",
            affected_buckets.agg(
                count("*").alias("packets"), *direction_counts(), *size_aggs
            ),
        )

    return Sink(
        packets,
        BatchLog(packets.sparkSession, output_dir),
        write_batch,
        folded={"ledger": (), "buckets": BUCKET},
    )


def traffic_signals_sink(packets: DataFrame, output_dir: str) -> Sink:
    """Build a sink that upserts signals for new packets and those that follow them in event time."""

    def write_batch(batch: Batch, batch_df: DataFrame) -> None:
        ledger_entries = record_samples(
            batch, batch_df.drop("protocol"), TRAFFIC, UNBOUNDED_BUCKETS
        )
        signals = recompute_traffic_signals(batch, ledger_entries, UNBOUNDED_BUCKETS)
        batch.write("signals", signals.rows.select(*PACKET_SIGNALS))

    return Sink(
        packets,
        BatchLog(packets.sparkSession, output_dir),
        write_batch,
        folded={"ledger": (), "signals": _PACKET_KEYS},
    )


def movement_features_sink(
    samples: DataFrame, recordings: DataFrame, output_dir: str
) -> Sink:
    """Build a sink that upserts channel statistics for new buckets and adjacent ones whose derivatives change."""

    def write_batch(batch: Batch, batch_df: DataFrame) -> None:
        ledger_entries = record_samples(
            batch, batch_df.drop(*MOVEMENT.categories), MOVEMENT
        )
        summary = summarise(
            recompute_movement_signals(batch, ledger_entries), MOVEMENT.channels
        )
        batch.write(
            "features", attach_bucket_metadata(summary.statistics(), recordings)
        )

    return Sink(
        samples,
        BatchLog(samples.sparkSession, output_dir),
        write_batch,
        folded={"ledger": (), "features": BUCKET},
    )


def upload_ingest_sink(uploads: DataFrame, output_dir: str) -> Sink:
    """Build a sink that writes the typed samples, ``quarantine`` and ``outcomes`` for each path's latest upload.

    Read the tables with ``operators.versions.current_rows``, which filters out superseded versions.
    """

    def write_batch(batch: Batch, batch_df: DataFrame) -> None:
        lines_df = upload_lines(record_uploads(batch, batch_df))
        with cached(without_source_text(parse_lines(lines_df))) as parsed_df:
            version_keys = ["file_path", "upload_id"]
            tables = {
                modality.sample_table: typed_samples(parsed_df, modality, version_keys)
                for modality in MODALITIES
            }
            tables.update(
                quarantine=rejections(parsed_df), outcomes=file_outcomes(parsed_df)
            )
            map_concurrently(
                batch.log.spark, lambda name: batch.write(name, tables[name]), tables
            )

    return Sink(
        uploads,
        BatchLog(uploads.sparkSession, output_dir),
        write_batch,
        folded={"uploads": (), "outcomes": ()},
    )


def stream_traffic_buckets(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain 10-second packet size statistics from a stream with late and duplicate packets."""
    output_dir = resolve_output_dir(spark, "traffic-buckets", output)
    packets = read_samples(spark, data_dir, TRAFFIC)
    sink = traffic_buckets_sink(
        read_inbox(spark, output_dir, packets.schema), output_dir
    )
    replay(packets, unix_micros("logged_at"), output_dir, sink)
    return sink.log.latest("buckets", BUCKET)


def stream_traffic_signals(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain inter-packet gaps and running totals across batches, correcting for out-of-order packets."""
    output_dir = resolve_output_dir(spark, "traffic-signals", output)
    packets = read_samples(spark, data_dir, TRAFFIC)
    sink = traffic_signals_sink(
        read_inbox(spark, output_dir, packets.schema), output_dir
    )
    replay(packets, unix_micros("logged_at"), output_dir, sink)
    return sink.log.latest("signals", _PACKET_KEYS)


def stream_movement_features(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build 10-second movement statistics from a sample stream, with derivatives that span batches."""
    output_dir = resolve_output_dir(spark, "movement-buckets", output)
    samples = read_samples(spark, data_dir, MOVEMENT)
    recordings = accepted_recordings(spark, data_dir, MOVEMENT)
    sink = movement_features_sink(
        read_inbox(spark, output_dir, samples.schema), recordings, output_dir
    )
    replay(samples, unix_micros("logged_at"), output_dir, sink)
    return sink.log.latest("features", BUCKET)


def stream_upload_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest recordings as they are uploaded, and return the status of every path."""
    output_dir = resolve_output_dir(spark, "upload-ingest", output)
    uploads = read_table(spark, data_dir, "uploads")
    sink = upload_ingest_sink(read_inbox(spark, output_dir, uploads.schema), output_dir)
    replay(uploads, col("upload_id"), output_dir, sink)
    return get_upload_status(sink.log)


def get_upload_status(log: BatchLog) -> DataFrame:
    """Return each path's version count and the ingestion outcome of its latest upload."""
    latest_df = latest_versions(log.read("uploads"))
    return latest_df.join(
        log.read("outcomes"), ["file_path", "upload_id", "batch_no"]
    ).drop("batch_no")
