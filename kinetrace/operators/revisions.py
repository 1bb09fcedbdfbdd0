"""Incrementally recompute signals and summaries for late, out-of-order or duplicate samples.

Each batch writes its new ``samples`` and a small ``ledger`` that indexes their buckets. The
ledger identifies which buckets to recompute and which earlier batches hold their samples, so a
batch reads only those instead of scanning the full history.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, collect_set, explode, lit, try_sum

from kinetrace.functions.buckets import STUDY_BUCKETS, TimeBuckets, is_finite_time
from kinetrace.operators.frames import Lookup, union_all
from kinetrace.operators.signals import (
    REPRESENTED_COUNT,
    add_movement_signals,
    add_traffic_signals,
    order_by_time,
)
from kinetrace.operators.slicing import Sliced, estimate_sort_tasks
from kinetrace.sources.batch_log import Batch
from kinetrace.study import TRAFFIC, Modality

BUCKET = ["recording_id", "bucket_no"]


def record_samples(
    batch: Batch,
    samples: DataFrame,
    modality: Modality,
    buckets: TimeBuckets = STUDY_BUCKETS,
) -> DataFrame:
    """Write the previously unseen ``samples`` that have a finite timestamp and return their ledger entries."""
    incoming_df = (
        samples.where(is_finite_time())
        .drop("logged_at")
        .withColumn("bucket_no", buckets.number())
    )
    task_count = estimate_sort_tasks(incoming_df, incoming_df.count())
    new_df = (
        incoming_df.repartition(task_count, "recording_id", "seq")
        if task_count
        else incoming_df
    ).distinct()
    if batch.earlier:
        matching_entries = batch.read("ledger").join(
            incoming_df.select(*BUCKET).distinct(), BUCKET, "left_semi"
        )
        existing_df = _read_ledger_samples(
            batch, matching_entries.select(*BUCKET, "batch_no")
        )
        new_df = new_df.join(existing_df, ["recording_id", "seq"], "left_anti")
    written_df = batch.write("samples", new_df.sortWithinPartitions(*BUCKET))
    if modality == TRAFFIC:
        return batch.write(
            "ledger",
            _aggregate_packets(
                written_df.withColumn(REPRESENTED_COUNT, lit(1)), BUCKET
            ),
        )
    return batch.write("ledger", written_df.select(*BUCKET).distinct())


def read_affected_samples(batch: Batch, entries: DataFrame) -> DataFrame:
    """Read all samples stored so far for the buckets in the ledger ``entries``."""
    affected_entries = batch.read("ledger").join(entries, BUCKET, "left_semi")
    return _read_ledger_samples(batch, affected_entries.select(*BUCKET, "batch_no"))


def recompute_traffic_signals(
    batch: Batch, entries: DataFrame, buckets: TimeBuckets = STUDY_BUCKETS
) -> Sliced:
    """Recompute signals for each recording in ``entries``, starting at its earliest affected bucket.

    Earlier packets are not read. Their ledger entries are aggregated into one carry-in row per direction.
    """
    start_buckets = entries.groupBy("recording_id").agg(
        F.min("bucket_no").alias("since")
    )
    ledger = batch.read("ledger").join(start_buckets, "recording_id")
    affected_df = _read_ledger_samples(
        batch, ledger.where("bucket_no >= since").select(*BUCKET, "batch_no")
    )
    carry_in_df = _aggregate_packets(
        ledger.where("bucket_no < since"), ["recording_id"]
    )
    packets = union_all(
        [
            affected_df.withColumns(
                {REPRESENTED_COUNT: lit(1), "is_revised": lit(True)}
            ),
            carry_in_df,
        ]
    )
    signals = add_traffic_signals(order_by_time(packets, buckets=buckets))
    return signals.with_rows(signals.rows.where("is_revised"))


def recompute_movement_signals(batch: Batch, entries: DataFrame) -> Sliced:
    """Recompute signals for every bucket within the horizon that the samples for ``entries`` can affect.

    A sample affects the derivatives of the previous sample and the next two. A bucket may hold only
    one sample, so the same window bounds apply to non-empty buckets.
    """
    bucket_window = Window.partitionBy("recording_id").orderBy("bucket_no")
    has_new_samples = F.max(array_contains("batch_numbers", batch.number))
    required_entries = (
        batch.read("ledger")
        .join(entries, "recording_id", "left_semi")
        .groupBy(*BUCKET)
        .agg(collect_set("batch_no").alias("batch_numbers"))
        .withColumn(
            "is_revised",
            has_new_samples.over(bucket_window.rowsBetween(-2, 1))
            & STUDY_BUCKETS.inside(),
        )
        .withColumn(
            "is_needed", F.max("is_revised").over(bucket_window.rowsBetween(-1, 2))
        )
        .where("is_needed")
        .select(*BUCKET, "is_revised", explode("batch_numbers").alias("batch_no"))
    )
    signals = add_movement_signals(
        order_by_time(_read_ledger_samples(batch, required_entries))
    )
    return signals.with_rows(signals.rows.where("is_revised"))


def _read_ledger_samples(batch: Batch, entries: DataFrame) -> DataFrame:
    """Read the stored samples for the ledger ``entries``, joined with any extra columns in ``entries``."""
    entry_lookup = Lookup.of(entries.distinct(), "ledger-entries")
    batch_numbers = [
        number
        for (number,) in entry_lookup.rows.select("batch_no").distinct().collect()
    ]
    # If there are no entries, read any one batch so the empty result has the right schema.
    samples = batch.read(
        "samples", batch_numbers or [min(batch.earlier, default=batch.number)]
    )
    return samples.join(entry_lookup.side, [*BUCKET, "batch_no"]).drop("batch_no")


def _aggregate_packets(packets: DataFrame, keys: list[str]) -> DataFrame:
    """Aggregate packets into one row per ``keys`` and direction, with the last packet's timestamp."""
    return packets.groupBy(*keys, "direction").agg(
        F.max("time_s").alias("time_s"),
        F.max("seq").alias("seq"),
        try_sum("size").alias("size"),
        F.sum(REPRESENTED_COUNT).alias(REPRESENTED_COUNT),
    )
