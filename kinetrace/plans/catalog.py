"""Catalog of the recordings in a corpus, with coverage and data quality reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    lit,
    when,
)

from kinetrace.functions.buckets import STUDY_BUCKETS, is_finite_time
from kinetrace.functions.paths import ACCEPTED, extract_path_fields, classify_path
from kinetrace.operators.frames import union_all
from kinetrace.operators.labels import subject_labels
from kinetrace.operators.slicing import IS_OVERLAP, slice_groups
from kinetrace.session import run_concurrently
from kinetrace.sources.tables import read_samples, read_table
from kinetrace.study import GAMES, MODALITIES, Modality

_RECORDING_KEYS = ["modality", "recording_id"]


def catalog_corpus_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse modality, game and subject from every listed path, and classify whether it is a recording."""
    path = col("file_path")
    files_df = read_table(spark, data_dir, "corpus_files").select(
        "file_id", "file_path"
    )
    return files_df.withColumns(
        {**extract_path_fields(path), "status": classify_path(path)}
    )


def accepted_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accepted files, with ``file_id`` renamed to ``recording_id`` to match the sample tables."""
    catalog_df = catalog_corpus_files(spark, data_dir).where(col("status") == ACCEPTED)
    return catalog_df.withColumnRenamed("file_id", "recording_id").drop("status")


def accepted_recordings(
    spark: SparkSession, data_dir: str, modality: Modality
) -> DataFrame:
    """Return ``recording_id``, ``game`` and ``subject`` for the recordings of ``modality``.

    The catalog grows with the corpus, so join it to aggregates rather than to samples.
    """
    files_df = accepted_files(spark, data_dir).where(col("modality") == modality.name)
    return files_df.select("recording_id", "game", "subject")


def labelled_recordings(
    spark: SparkSession, data_dir: str, modality: Modality
) -> DataFrame:
    """Return the accepted recordings of enrolled subjects, with each subject's ``label``."""
    labels_df = subject_labels(read_table(spark, data_dir, "participants"))
    return accepted_recordings(spark, data_dir, modality).join(labels_df, "subject")


def corpus_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report coverage per participant, modality and game, to identify participants with missing minutes."""
    buckets = STUDY_BUCKETS
    recording_stats_df = (
        _sample_times(spark, data_dir)
        .where(is_finite_time())
        .withColumn("bucket_no", buckets.number())
        .where(buckets.inside())
        .groupBy(*_RECORDING_KEYS, "bucket_no")
        .agg(count_distinct("seq").alias("samples"))
        .withColumn("minute_no", buckets.minute())
        .groupBy(*_RECORDING_KEYS)
        .agg(
            F.sum("samples").alias("samples"),
            count("*").alias("buckets"),
            expr("bit_or(shiftleft(1L, minute_no))").alias("minute_bits"),
        )
    )
    coverage_keys = ["subject", "modality", "game"]
    actual_df = (
        accepted_files(spark, data_dir)
        .join(recording_stats_df, _RECORDING_KEYS, "left")
        .groupBy(*coverage_keys)
        .agg(
            count("*").alias("recordings"),
            count_if(col("samples").isNull()).alias("empty_recordings"),
            F.sum("samples").alias("samples"),
            F.sum("buckets").alias("buckets"),
            bit_count(bit_or("minute_bits")).alias("minutes_covered"),
        )
    )
    expected_df = (
        read_table(spark, data_dir, "participants")
        .select(
            "subject",
            explode(lit([modality.name for modality in MODALITIES])).alias("modality"),
        )
        .withColumn("game", explode(lit(list(GAMES))))
    )
    coverage_df = expected_df.join(actual_df, coverage_keys, "left").fillna(0)
    return coverage_df.withColumn(
        "is_complete", col("minutes_covered") == buckets.horizon_minutes
    )


def recording_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each recording's duplicate rows and invalid, out-of-order or tied timestamps, which distort its signals."""
    samples_df = _sample_times(spark, data_dir)
    valid_df = samples_df.where(is_finite_time())
    counts_df = samples_df.groupBy(*_RECORDING_KEYS).agg(
        count("*").alias("stored_rows"),
        count_distinct(when(~is_finite_time(), col("seq"))).alias("untimed_rows"),
    )
    metric_dfs = run_concurrently(
        spark, lambda: _line_order_faults(valid_df), lambda: _time_gaps(valid_df)
    )

    def sum_or_zero(name: str):
        return coalesce(F.sum(name), lit(0))

    return (
        union_all([counts_df, *metric_dfs])
        .groupBy(*_RECORDING_KEYS)
        .agg(
            sum_or_zero("stored_rows").alias("stored_rows"),
            (
                sum_or_zero("stored_rows")
                - sum_or_zero("untimed_rows")
                - sum_or_zero("timed_rows")
            ).alias("repeated_rows"),
            sum_or_zero("untimed_rows").alias("untimed_rows"),
            sum_or_zero("backward_steps").alias("backward_steps"),
            (sum_or_zero("timed_rows") - sum_or_zero("distinct_times")).alias(
                "zero_steps"
            ),
            F.max("longest_gap_s").alias("longest_gap_s"),
            sum_or_zero("outside_horizon").alias("outside_horizon"),
        )
    )


def _sample_times(spark: SparkSession, data_dir: str) -> DataFrame:
    return union_all(
        read_samples(spark, data_dir, modality).select(
            lit(modality.name).alias("modality"), "recording_id", "seq", "time_s"
        )
        for modality in MODALITIES
    )


def _line_order_faults(valid_df: DataFrame) -> DataFrame:
    slices = slice_groups(valid_df, _RECORDING_KEYS, ["seq"])
    return (
        slices.with_neighbours(before=1)
        .selectExpr(
            "*",
            f"seq <=> lag(seq) OVER ({slices.over()}) AS is_copy",
            f"time_s < lag(time_s) OVER ({slices.over()}) AS is_backward",
        )
        .where(~col(IS_OVERLAP) & ~col("is_copy"))
        .withColumn("bucket_no", STUDY_BUCKETS.number())
        .groupBy(*_RECORDING_KEYS)
        .agg(
            count("*").alias("timed_rows"),
            count_if("is_backward").alias("backward_steps"),
            count_if(~STUDY_BUCKETS.inside()).alias("outside_horizon"),
        )
    )


def _time_gaps(valid_df: DataFrame) -> DataFrame:
    slices = slice_groups(valid_df.drop("seq"), _RECORDING_KEYS, ["time_s"])
    return (
        slices.with_neighbours(before=1)
        .selectExpr("*", f"time_s - lag(time_s) OVER ({slices.over()}) AS gap_s")
        .where(~col(IS_OVERLAP))
        .groupBy(*_RECORDING_KEYS)
        .agg(
            count_if(~col("gap_s").eqNullSafe(0)).alias("distinct_times"),
            F.max("gap_s").alias("longest_gap_s"),
        )
    )
