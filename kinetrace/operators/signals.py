"""Per-sample signals: motion derivatives, device distances, packet rates and running totals."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, dense_rank, expr, lit, try_sum

from kinetrace.functions.buckets import STUDY_BUCKETS, TimeBuckets, is_finite_time
from kinetrace.functions.sql_text import finite_or_null, euclidean_norm, quoted
from kinetrace.operators.slicing import IS_OVERLAP, SLICE, Sliced, slice_groups
from kinetrace.study import (
    AXES,
    DEVICE_PAIRS,
    DEVICES,
    MOVEMENT,
    POSE_COLUMNS,
    Modality,
)

TRAFFIC_SIGNALS = ("gap_s", "size_rate", "size_cumsum", "packet_count")

# Optional column: the number of packets aggregated into a row, whose size is then their total size.
REPRESENTED_COUNT = "stands_for"


def order_by_time(
    samples: DataFrame,
    keys: Sequence[str] = ("recording_id",),
    buckets: TimeBuckets = STUDY_BUCKETS,
) -> Sliced:
    """Keep samples with a finite timestamp, add ``bucket_no`` and order by time and ``seq``."""
    bucketed_df = samples.where(is_finite_time()).withColumn(
        "bucket_no", buckets.number()
    )
    return slice_groups(
        bucketed_df, keys, ["bucket_no", "time_s", "seq"], coarse_lead=True
    )


def deduplicate_samples(samples: Sliced) -> Sliced:
    """Keep one row per ``seq``. Duplicates are adjacent in time order, so no extra shuffle is needed."""
    flagged_df = samples.with_borrowed().selectExpr("*", _duplicate_flag_sql(samples))
    return samples.with_rows(
        flagged_df.where("NOT _copy").select(*samples.rows.columns)
    )


def add_movement_signals(samples: Sliced) -> Sliced:
    """Deduplicate samples and add velocities, accelerations, speeds and distances between devices.

    A derivative is the change since the previous sample divided by the time until the next one; the
    last sample reuses the previous time step. It is null if an input is null or the time step is 0.
    """
    over_clause = f"OVER ({samples.over()})"
    columns = samples.rows.columns
    deltas = (
        samples.with_neighbours(before=2, after=1)
        .withColumns({name: expr(finite_or_null(name)) for name in POSE_COLUMNS})
        .selectExpr(
            "*",
            _duplicate_flag_sql(samples),
            f"time_s - lag(time_s) {over_clause} AS _step_before",
            *(
                f"{name} - lag({name}) {over_clause} AS _{name}_change"
                for name in POSE_COLUMNS
            ),
        )
        .where("NOT _copy")
        .selectExpr(
            "*",
            f"coalesce(lead(time_s) {over_clause} - time_s, _step_before) AS _step",
            *(
                f"try_divide(lag(_{name}_change) {over_clause}, _step_before) AS _{name}_vel_before"
                for name in POSE_COLUMNS
            ),
        )
        .where(~col(IS_OVERLAP))
    )
    velocities = deltas.selectExpr(
        "*",
        *(f"try_divide(_{name}_change, _step) AS {name}_vel" for name in POSE_COLUMNS),
    )
    accelerations = [
        f"try_divide({name}_vel - _{name}_vel_before, _step) AS {name}_acc"
        for name in POSE_COLUMNS
    ]
    speeds = [
        euclidean_norm(f"{device}_pos_{axis}_vel" for axis in AXES)
        + f" AS {device}_speed"
        for device in DEVICES
    ]
    distances = [
        f"{distance(device_a, device_b)} AS dist_{device_a}_{device_b}"
        for device_a, device_b in DEVICE_PAIRS
    ]
    signals_df = velocities.selectExpr("*", *accelerations, *speeds, *distances)
    return samples.with_rows(
        signals_df.selectExpr(*map(quoted, columns), *MOVEMENT.signals)
    )


def distance(device_a: str, device_b: str) -> str:
    """Return a SQL expression for the Euclidean distance between the positions of two devices."""
    return euclidean_norm(
        f"{device_a}_pos_{axis} - {device_b}_pos_{axis}" for axis in AXES
    )


def add_traffic_signals(packets: Sliced) -> Sliced:
    """Deduplicate packets and add ``gap_s``, ``size_rate``, ``size_cumsum`` and ``packet_count``.

    The gap is the time since the previous packet in any direction, or 0 for the first packet.
    Running totals are computed per direction and never reset.
    """
    columns = packets.rows.columns
    if REPRESENTED_COUNT not in columns:
        packets = packets.with_rows(
            packets.rows.withColumn(REPRESENTED_COUNT, lit(1).cast("bigint"))
        )
    df = packets.with_borrowed(*([_carry_in_totals(packets)] if packets.is_cut else []))
    running_window = f"OVER ({packets.over('direction')} ROWS UNBOUNDED PRECEDING)"
    signals_df = (
        df.selectExpr(
            "*",
            _duplicate_flag_sql(packets),
            f"coalesce(time_s - lag(time_s) OVER ({packets.over()}), 0D) AS gap_s",
        )
        .where("NOT _copy")
        .selectExpr(
            "*",
            "try_divide(size, gap_s) AS size_rate",
            f"IF(direction IS NULL OR size IS NULL, NULL, try_sum(size) {running_window}) AS size_cumsum",
            f"IF(direction IS NULL, NULL, sum({REPRESENTED_COUNT}) {running_window}) AS packet_count",
        )
        .where(~col(IS_OVERLAP))
    )
    return packets.with_rows(signals_df.select(*map(quoted, columns), *TRAFFIC_SIGNALS))


def bucketed_signals(
    samples: DataFrame,
    modality: Modality,
    keys: Sequence[str] = ("recording_id",),
    buckets: TimeBuckets = STUDY_BUCKETS,
) -> Sliced:
    """Return the deduplicated samples within the horizon, with signals derived from the full recording."""
    if modality == MOVEMENT:
        signals = add_movement_signals(order_by_time(samples, keys, buckets))
    else:
        # Traffic signals never depend on later packets, so the horizon filter can be pushed down to the scan.
        filtered_df = samples.where(col("time_s") < buckets.end_s)
        signals = add_traffic_signals(order_by_time(filtered_df, keys, buckets))
    return signals.with_rows(signals.rows.where(buckets.inside()))


def _duplicate_flag_sql(samples: Sliced) -> str:
    return f"coalesce(seq = lag(seq) OVER ({samples.over()}), false) AS _copy"


def _carry_in_totals(packets: Sliced) -> DataFrame:
    """Return one row per slice and direction with the totals of all packets before that slice.

    The row has the timestamp of the last preceding packet and no ``seq``, so it sorts first.
    """
    slice_totals = (
        packets.dealt(
            packets.cut_rows.select(
                *packets.partition,
                "seq",
                "time_s",
                "direction",
                "size",
                REPRESENTED_COUNT,
            )
        )
        .distinct()
        .groupBy(*packets.partition, "direction")
        .agg(
            F.max("time_s").alias("time_s"),
            try_sum("size").alias("size"),
            F.sum(REPRESENTED_COUNT).alias(REPRESENTED_COUNT),
        )
    )
    recording_window = Window.partitionBy(*packets.keys)
    preceding_window = recording_window.orderBy("_slice_no").rangeBetween(
        Window.unboundedPreceding, -1
    )
    direction_window = preceding_window.partitionBy(*packets.keys, "direction")
    return (
        slice_totals.withColumn(
            "_slice_no", dense_rank().over(recording_window.orderBy(SLICE))
        )
        .select(
            *packets.partition,
            "direction",
            F.max("time_s").over(preceding_window).alias("time_s"),
            try_sum("size").over(direction_window).alias("size"),
            F.sum(REPRESENTED_COUNT).over(direction_window).alias(REPRESENTED_COUNT),
        )
        .where(col("time_s").isNotNull())
    )
