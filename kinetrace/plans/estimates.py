"""Approximate queries for tables where exact results are too expensive to compute."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from kinetrace.models.base import TrainRows, label_array
from kinetrace.models.neighbours import fit_nearest_neighbours
from kinetrace.operators.frames import finite_values, local_table, materialise_lookup
from kinetrace.operators.profiling import is_constant
from kinetrace.operators.quantiles import approximate_quartiles
from kinetrace.operators.signals import bucketed_signals
from kinetrace.operators.splits import HELD_OUT, TEST, TRAIN
from kinetrace.plans.catalog import labelled_recordings
from kinetrace.plans.profiles import TABLE_KEYS, table_profiles
from kinetrace.plans.training_sets import prepare_training_set
from kinetrace.session import map_concurrently
from kinetrace.sources.tables import read_samples
from kinetrace.study import MOVEMENT, POSE_COLUMNS, TRAFFIC

_NEIGHBOUR_SCHEMA = "row_id bigint, place int, split string, neighbour_id bigint, neighbour_label int, distance double"


def approx_bucket_quartiles(
    spark: SparkSession, data_dir: str, rank_error: float = 0.01
) -> DataFrame:
    """Estimate packet size and byte rate quartiles per bucket, using bounded memory."""
    signals = bucketed_signals(read_samples(spark, data_dir, TRAFFIC), TRAFFIC)
    group_keys = [*signals.keys, "bucket_no"]
    values_df = finite_values(
        signals.rows, group_keys, ["size", "size_rate"]
    ).withColumnRenamed("feature", "channel")
    return approximate_quartiles(values_df, [*group_keys, "channel"], rank_error)


def approx_subject_pose_quartiles(
    spark: SparkSession, data_dir: str, rank_error: float = 0.005
) -> DataFrame:
    """Estimate the quartiles of each pose channel per participant and game, over all their samples."""
    recordings_df = materialise_lookup(
        labelled_recordings(spark, data_dir, MOVEMENT), "recordings"
    )
    samples_df = (
        read_samples(spark, data_dir, MOVEMENT)
        .select("recording_id", "seq", *POSE_COLUMNS)
        .distinct()
    )
    values_df = finite_values(
        samples_df.join(recordings_df, "recording_id"),
        ["subject", "game"],
        POSE_COLUMNS,
    )
    channels_df = values_df.withColumnRenamed("feature", "channel")
    return approximate_quartiles(
        channels_df, ["subject", "game", "channel"], rank_error
    )


def approx_column_variability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of every column in the feature tables. Counts of 0 and 1 are exact."""
    return table_profiles(spark, data_dir, estimate_distinct=True).select(
        *TABLE_KEYS,
        "column_name",
        "row_count",
        "distinct_estimate",
        (100 * col("distinct_estimate") / col("row_count")).alias("variability_pct"),
        is_constant().alias("is_constant"),
    )


def approx_nearest_buckets(
    spark: SparkSession, data_dir: str, recall: float = 0.96
) -> DataFrame:
    """Find five approximate nearest neighbours in the training split for each test and fast bucket.

    Only the nearest index cells are probed. The probe count needed to reach ``recall`` is
    calibrated per split, since fast-game rows are farther from the training data.
    """
    training_set = prepare_training_set(spark, data_dir, MOVEMENT)
    train_rows = TrainRows.of(training_set.split(TRAIN))
    if not train_rows.row_count:
        return local_table(spark, [], _NEIGHBOUR_SCHEMA)
    index = fit_nearest_neighbours(
        train_rows, cell_rows=8 * math.isqrt(train_rows.row_count)
    )
    test_probes, fast_probes = map_concurrently(
        spark,
        lambda split: index.cells_for_recall(training_set.split(split), recall),
        HELD_OUT,
    )
    query_df = training_set.split(*HELD_OUT)
    neighbours_df = index.nearest_within(
        query_df, when(col("split") == TEST, test_probes).otherwise(fast_probes)
    )
    return neighbours_df.join(query_df.select("row_id", "split"), "row_id").selectExpr(
        "row_id",
        "place",
        "split",
        "neighbour_id",
        f"{label_array(train_rows.labels)}[class_no] AS neighbour_label",
        "distance",
    )
