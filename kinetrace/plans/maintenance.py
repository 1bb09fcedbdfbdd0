"""Incremental feature table maintenance: upload upserts, late-arriving packets and resumable builds."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, least

from kinetrace.functions.buckets import STUDY_BUCKETS, is_finite_time
from kinetrace.functions.paths import is_recording
from kinetrace.operators.frames import materialise_lookup, union_all
from kinetrace.operators.parsing import parse_lines, typed_samples, without_source_text
from kinetrace.operators.portions import plan_chunks
from kinetrace.operators.revisions import (
    BUCKET,
    record_samples,
    recompute_traffic_signals,
)
from kinetrace.operators.signals import bucketed_signals
from kinetrace.operators.slicing import SLICE, Sliced, slice_groups
from kinetrace.operators.summaries import summarise
from kinetrace.operators.versions import current_rows, record_uploads
from kinetrace.plans.catalog import accepted_recordings
from kinetrace.plans.features import (
    BUCKET_KEYS,
    TRAFFIC_FEATURES,
    attach_bucket_metadata,
    movement_statistics,
)
from kinetrace.session import map_concurrently
from kinetrace.sources.batch_log import Batch, BatchLog
from kinetrace.sources.csv_corpus import upload_lines
from kinetrace.sources.storage import materialise, resolve_output_dir
from kinetrace.sources.tables import read_samples, read_table
from kinetrace.study import DIRECTIONS, MODALITIES, MOVEMENT, TRAFFIC, Modality


def upsert_uploaded_recordings(
    spark: SparkSession, data_dir: str, output: str | None = None, batches: int = 3
) -> DataFrame:
    """Upsert uploads into the stored feature table in arrival order and return the table.

    A newer version replaces all rows for its path; a late-arriving older version is ignored.
    Rerunning with the same ``output`` applies the uploads received since the previous run.
    """
    log = BatchLog(spark, resolve_output_dir(spark, "uploaded-features", output))
    uploads = read_table(spark, data_dir, "uploads")
    is_rerun = bool(log.committed())
    for batch_no, batch_filter in enumerate(
        plan_chunks(uploads, col("upload_id"), batches, log.folder)
    ):
        log.apply(
            batch_no, partial(upsert_uploads, uploads=uploads.where(batch_filter))
        )
    if is_rerun:
        pending = uploads.where(is_recording(col("file_path"))).join(
            log.read("uploads"), "upload_id", "left_anti"
        )
        if not pending.isEmpty():
            log.append(partial(upsert_uploads, uploads=pending))
    return current_rows(log, "features")


def upsert_uploads(batch: Batch, uploads: DataFrame) -> None:
    """Write channel statistics for the ``uploads`` that are the latest version of their path."""
    file_keys = ["file_path", "upload_id"]
    lines = parse_lines(upload_lines(record_uploads(batch, uploads)))
    parsed = materialise(without_source_text(lines), "parsed-lines", ["modality"])

    def compute_statistics(modality: Modality) -> DataFrame:
        signals = bucketed_signals(
            typed_samples(parsed, modality, file_keys), modality, file_keys
        )
        return summarise(signals, modality.channels).statistics()

    batch.write(
        "features",
        union_all(map_concurrently(batch.log.spark, compute_statistics, MODALITIES)),
    )


def merge_late_packets(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write traffic features for on-time packets, merge in the late packets, and return the table.

    Rerunning with the same ``output`` merges the packets received since the previous run. It also rebuilds
    recordings whose catalog entry or late packets have changed, so the result matches a full rebuild.
    """
    log = BatchLog(spark, resolve_output_dir(spark, "merged-traffic-features", output))
    recordings = accepted_recordings(spark, data_dir, TRAFFIC)
    is_rerun = bool(log.committed())
    packets = materialise(
        flag_late_rows(read_samples(spark, data_dir, TRAFFIC)),
        "flagged-packets",
        ["late"],
    )
    for batch_no, is_late in enumerate((False, True)):
        batch_packets = packets.where(col("late") == is_late)
        log.apply(
            batch_no,
            partial(merge_packets, packets=batch_packets, recordings=recordings),
        )
    if is_rerun:
        valid_packets = packets.where(
            is_finite_time() & (col("time_s") < STUDY_BUCKETS.end_s)
        )
        pending = valid_packets.join(
            log.read("samples"), ["recording_id", "seq"], "left_anti"
        )
        if not pending.isEmpty():
            log.append(partial(merge_packets, packets=pending, recordings=recordings))
        _rebuild_stale_recordings(log, packets, recordings)
    return _merged_features(log)


def merge_packets(batch: Batch, packets: DataFrame, recordings: DataFrame) -> None:
    """Rewrite the buckets containing ``packets`` and, because running totals change, all later buckets."""
    before_cutoff = packets.where(col("time_s") < STUDY_BUCKETS.end_s)
    signals = recompute_traffic_signals(
        batch, record_samples(batch, before_cutoff, TRAFFIC)
    )
    in_range_signals = signals.with_rows(signals.rows.where(STUDY_BUCKETS.inside()))
    batch.write("features", _features_with_arrival(in_range_signals, recordings))


def _features_with_arrival(signals: Sliced, recordings: DataFrame) -> DataFrame:
    summary = summarise(signals, TRAFFIC.channels, [*TRAFFIC.categories, "late"])
    features = attach_bucket_metadata(
        summary.wide({"direction": DIRECTIONS, "late": ["true", "false"]}), recordings
    )
    arrival_exprs = [
        "late_count_true AS late_packets",
        "late_count_false = 0 AS inserted",
    ]
    return features.selectExpr(*BUCKET_KEYS, *arrival_exprs, *TRAFFIC_FEATURES)


def _merged_features(log: BatchLog) -> DataFrame:
    """Return the latest row for each bucket, excluding tombstones (rows with a null ``game``)."""
    return log.latest("features", BUCKET).where("game IS NOT NULL")


def _rebuild_stale_recordings(
    log: BatchLog, packets: DataFrame, recordings: DataFrame
) -> None:
    """Reconcile stored buckets with the catalog and late packet counts, and rebuild recordings that differ."""
    bucketed = (
        packets.where(is_finite_time())
        .withColumn("bucket_no", STUDY_BUCKETS.number())
        .where(STUDY_BUCKETS.inside())
    )
    late_counts = bucketed.groupBy(*BUCKET).agg(
        expr("count(DISTINCT IF(late, seq, NULL)) AS late_packets")
    )
    expected = late_counts.join(recordings, "recording_id")
    stored = _merged_features(log)
    unmatched = (
        expected.union(stored.select(*expected.columns))
        .groupBy(*expected.columns)
        .count()
        .where("count = 1")
    )
    stale_ids = materialise_lookup(
        unmatched.select("recording_id").distinct(), "outdated-recordings"
    )

    def rebuild(batch: Batch) -> None:
        record_samples(batch, packets.limit(0), TRAFFIC)
        signals = bucketed_signals(
            packets.join(stale_ids, "recording_id", "left_semi"), TRAFFIC
        )
        tombstones = stored.select(*BUCKET).join(expected, BUCKET, "left_anti")
        batch.write(
            "features",
            union_all([_features_with_arrival(signals, recordings), tombstones]),
        )

    if not stale_ids.isEmpty():
        log.append(rebuild)


def flag_late_rows(samples: DataFrame) -> DataFrame:
    """Add a ``late`` flag, true if a row with a higher ``seq`` in the same recording was logged earlier."""
    sliced = slice_groups(samples, ["recording_id"], ["seq"])
    seq_desc_window = Window.partitionBy(*sliced.partition).orderBy(desc("seq"))
    min_logged_at = F.min("logged_at").over(
        seq_desc_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    if sliced.is_cut:
        later_window = (
            Window.partitionBy("recording_id")
            .orderBy(desc(SLICE))
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        later_mins = sliced.cut_rows.groupBy(*sliced.partition).agg(
            F.min(F.min("logged_at")).over(later_window).alias("beyond")
        )
        sliced = sliced.with_rows(
            sliced.rows.join(
                materialise_lookup(later_mins, "later-slices"),
                [*sliced.partition],
                "left",
            )
        )
        min_logged_at = least(min_logged_at, "beyond")
    return sliced.with_borrowed().select(
        *samples.columns, (min_logged_at < col("logged_at")).alias("late")
    )


class FeatureBuild:
    """A resumable movement feature build that runs in chunks of whole recordings."""

    def __init__(
        self, spark: SparkSession, data_dir: str, output_dir: str, portions: int = 3
    ) -> None:
        self.log = BatchLog(spark, output_dir)
        self._samples = read_samples(spark, data_dir, MOVEMENT)
        self._recordings = accepted_recordings(spark, data_dir, MOVEMENT)
        self._portions = plan_chunks(
            self._recordings, col("recording_id"), portions, output_dir
        )

    def write_portion(self, batch: Batch) -> None:
        """Write the features for chunk ``batch.number`` without committing them."""
        chunk_filter = self._portions[batch.number]
        batch.write(
            "features",
            movement_statistics(
                self._samples.where(chunk_filter), self._recordings.where(chunk_filter)
            ),
        )

    def finish(self) -> DataFrame:
        """Build all uncommitted chunks, then any newly added recordings, and return the feature table."""
        batch_numbers = range(len(self._portions))
        is_restart = bool(self.log.committed())
        map_concurrently(
            self.log.spark,
            lambda batch_no: self.log.apply(batch_no, self.write_portion),
            batch_numbers,
        )
        if is_restart:
            self._add_new_recordings()
        return self.log.read("features").drop("batch_no")

    def _add_new_recordings(self) -> None:
        built_ids = self.log.read("features").select("recording_id").distinct()
        pending = materialise_lookup(
            self._recordings.join(built_ids, "recording_id", "left_anti"),
            "new-recordings",
        )
        samples = self._samples.join(pending, "recording_id", "left_semi")
        bucketed = samples.where(is_finite_time()).withColumn(
            "bucket_no", STUDY_BUCKETS.number()
        )
        if not bucketed.where(STUDY_BUCKETS.inside()).isEmpty():
            self.log.append(
                lambda batch: batch.write(
                    "features", movement_statistics(samples, pending)
                )
            )


def resume_feature_build(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Simulate failure recovery: interrupt a movement feature build, resume it, and return the table.

    The first run commits one chunk and stops after writing the second, before committing it.
    """
    output_dir = resolve_output_dir(spark, "resumable-features", output)
    interrupted_build = FeatureBuild(spark, data_dir, output_dir)
    if interrupted_build.log.apply(0, interrupted_build.write_portion):
        interrupted_build.write_portion(interrupted_build.log.begin(1))
    return FeatureBuild(spark, data_dir, output_dir).finish()
