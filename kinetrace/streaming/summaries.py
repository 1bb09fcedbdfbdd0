"""Streaming jobs for bucket summaries: running profiles, enrolment and live identification.

Profiles are streaming aggregations. Their state is bounded at one row per feature and game or
participant, regardless of how long the stream runs.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    var_pop,
    when,
)

from kinetrace.models.identifier import Identifier
from kinetrace.operators.frames import finite_values
from kinetrace.operators.labels import attach_labels, subject_labels, unlabelled_rows
from kinetrace.operators.metrics import count_votes, majority_vote
from kinetrace.operators.splits import TRAIN_MINUTES
from kinetrace.plans.cleaning import labelled_rows
from kinetrace.plans.identification import load_or_train_identifier
from kinetrace.plans.profiles import numeric_features
from kinetrace.sources.batch_log import Batch, BatchLog
from kinetrace.sources.storage import resolve_output_dir
from kinetrace.sources.tables import read_stats, read_table
from kinetrace.streaming.runner import Sink, read_inbox, replay
from kinetrace.study import FAST, MOVEMENT, SLOW, TRAFFIC

_RECORDING_KEYS = ["id_path", "label"]
_STATE_PARTITIONS = 4


def column_profile_sink(stats_df: DataFrame, output_dir: str) -> Sink:
    """Build a sink that upserts the missing count, range and constant flag per game and numeric feature."""
    min_value = F.min("value")
    max_value = F.max("value")
    profile_df = (
        finite_values(stats_df, ["game"], numeric_features(stats_df))
        .groupBy("game", "feature")
        .agg(
            count("*").alias("row_count"),
            count_if(col("value").isNull()).alias("missing_count"),
            min_value.alias("min_value"),
            max_value.alias("max_value"),
            coalesce(min_value == max_value, lit(False)).alias("is_constant"),
        )
    )
    return _table_sink(profile_df, output_dir, "profile", ["game", "feature"])


def enrolment_sinks(
    stats_df: DataFrame, labels_df: DataFrame, output_dir: str
) -> tuple[Sink, Sink]:
    """Build sinks that upsert each participant's training-window feature moments and quarantine unlabelled rows."""
    labelled_df = attach_labels(stats_df, labels_df)
    is_training = (col("game") == SLOW) & col("time_interval").between(1, TRAIN_MINUTES)
    enrolled_df = labelled_df.where(is_training & col("label").isNotNull())
    profiles_df = (
        finite_values(enrolled_df, ["subject"], numeric_features(stats_df))
        .groupBy("subject", "feature")
        .agg(
            count("value").alias("value_count"),
            avg("value").alias("mean"),
            when(F.min("value") == F.max("value"), 0.0)
            .otherwise(var_pop("value"))
            .alias("variance"),
        )
    )
    return (
        _table_sink(
            profiles_df, f"{output_dir}/enrolled", "profiles", ["subject", "feature"]
        ),
        _table_sink(
            unlabelled_rows(labelled_df), f"{output_dir}/unknown", "quarantine"
        ),
    )


def identification_sink(
    stats_df: DataFrame, identifier: Identifier, output_dir: str
) -> Sink:
    """Build a sink that writes ``predictions`` for labelled fast-game rows exactly once, plus per-batch ``votes``."""

    def write_batch(batch: Batch, batch_df: DataFrame) -> None:
        fast_game_df = labelled_rows(
            batch_df.where(col("game") == FAST), identifier.labels
        )
        predictions_df = batch.write(
            "predictions",
            identifier.score(fast_game_df, FAST, ["row_id", *_RECORDING_KEYS]),
        )
        batch.write("votes", count_votes(predictions_df, _RECORDING_KEYS))

    return Sink(
        stats_df,
        BatchLog(stats_df.sparkSession, output_dir),
        write_batch,
        folded={"votes": ()},
    )


def get_leading_labels(log: BatchLog) -> DataFrame:
    """Return the current majority-vote label and the number of correct votes for each ``id_path``."""
    votes_df = (
        log.read("votes")
        .groupBy(*_RECORDING_KEYS, "prediction")
        .agg(F.sum("votes").alias("votes"))
    )
    correct_votes = expr("sum(IF(prediction = label, votes, 0)) AS correct")
    return (
        majority_vote(votes_df, _RECORDING_KEYS, correct_votes)
        .withColumnRenamed("prediction", "leading_label")
        .drop("margin")
    )


def stream_column_profile(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update missing counts, scaling ranges and constant flags as traffic summaries arrive."""
    output_dir = resolve_output_dir(spark, "column-profile", output)
    stats_df = read_stats(spark, data_dir, TRAFFIC)
    sink = column_profile_sink(
        read_inbox(spark, output_dir, stats_df.schema), output_dir
    )
    replay(stats_df, col("row_id"), output_dir, sink)
    return sink.log.latest("profile", ["game", "feature"])


def stream_subject_enrolment(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update each participant's movement means and variances as their slow-game summaries arrive."""
    output_dir = resolve_output_dir(spark, "enrolment", output)
    stats_df = read_stats(spark, data_dir, MOVEMENT)
    labels_df = subject_labels(read_table(spark, data_dir, "participants"))
    profiles_sink, quarantine_sink = enrolment_sinks(
        read_inbox(spark, output_dir, stats_df.schema), labels_df, output_dir
    )
    replay(stats_df, col("row_id"), output_dir, profiles_sink, quarantine_sink)
    return profiles_sink.log.latest("profiles", ["subject", "feature"])


def stream_identification(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score incoming fast-game summaries with a saved model and maintain a majority vote per recording."""
    output_dir = resolve_output_dir(spark, "live-identification", output)
    stats_df = read_stats(spark, data_dir, MOVEMENT)
    identifier = load_or_train_identifier(spark, data_dir, "gaussian_bayes", output_dir)
    sink = identification_sink(
        read_inbox(spark, output_dir, stats_df.schema), identifier, output_dir
    )
    replay(stats_df, col("row_id"), output_dir, sink)
    return get_leading_labels(sink.log)


def _table_sink(
    stream_df: DataFrame, output_dir: str, table: str, keys: Sequence[str] = ()
) -> Sink:
    """Build a sink that upserts ``stream_df`` into ``table`` by ``keys``, or appends if no keys are given."""
    log = BatchLog(stream_df.sparkSession, output_dir)
    output_mode = "update" if keys else "append"
    return Sink(
        stream_df,
        log,
        lambda batch, batch_df: batch.write(table, batch_df),
        output_mode,
        _STATE_PARTITIONS,
        {table: keys},
    )
