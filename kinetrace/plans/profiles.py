"""Data profiling reports on the feature tables before cleaning."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, row_number, when

from kinetrace.operators.correlation import pairwise_correlations
from kinetrace.operators.drift import game_shift
from kinetrace.operators.frames import for_each_modality, numeric_columns
from kinetrace.operators.labels import attach_labels, subject_labels, with_label_status
from kinetrace.operators.profiling import (
    constant_columns,
    incomplete_columns,
    profile_columns,
)
from kinetrace.sources.tables import get_feature_columns, read_stats, read_table
from kinetrace.study import GAMES, MOVEMENT

TABLE_KEYS = ["modality", "game"]


def constant_columns_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the columns with a single distinct value, per modality and game."""
    return constant_columns(table_profiles(spark, data_dir), TABLE_KEYS)


def missing_values_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the columns with null or non-finite values, per modality and game, highest missing count first."""
    return incomplete_columns(table_profiles(spark, data_dir), TABLE_KEYS)


def column_alignment_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each feature's value ranges, expected cleaning outcome and final column position."""

    def build_profile(stats: DataFrame) -> DataFrame:
        return profile_columns(stats, ["game"], get_feature_columns(stats))

    def get_game_value(game: str, column: str):
        return F.max(when(col("game") == game, col(column)))

    range_aggs = {
        f"{game}_{bound}": get_game_value(game, f"{bound}_value")
        for game in GAMES
        for bound in ("min", "max")
    }
    varies_aggs = {
        f"{game}_varies": coalesce(get_game_value(game, "varies"), lit(False))
        for game in GAMES
    }
    outcome = (
        when(col("slow_varies") & col("fast_varies"), "kept")
        .when(col("slow_varies"), "zero_filled")
        .when(col("fast_varies"), "dropped_from_fast")
        .otherwise("dropped")
    )
    feature_window = Window.partitionBy("modality", "slow_varies").orderBy("feature")
    column_no = when(col("slow_varies"), row_number().over(feature_window) - 1)
    return (
        _for_each_table(spark, data_dir, build_profile)
        .groupBy("modality", col("column_name").alias("feature"))
        .agg(
            *(
                column.alias(name)
                for name, column in {**range_aggs, **varies_aggs}.items()
            )
        )
        .select(
            "modality",
            "feature",
            outcome.alias("outcome"),
            column_no.alias("column_no"),
            *range_aggs,
        )
    )


def subject_label_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve every identity path in the feature tables to a label, or report why it is unlabelled."""
    labels = subject_labels(read_table(spark, data_dir, "participants"))
    path_counts = _for_each_table(
        spark, data_dir, lambda stats: stats.groupBy("id_path").count()
    )
    return with_label_status(attach_labels(path_counts, labels)).selectExpr(
        "modality",
        "id_path",
        "subject AS segment",
        "label",
        "status",
        "count AS row_count",
    )


def slow_fast_feature_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feature's distribution shift between games, which explains the drop in transfer accuracy."""
    return _for_each_table(
        spark, data_dir, lambda stats: game_shift(stats, numeric_features(stats))
    )


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of the movement features per game to find redundant features."""
    stats = read_stats(spark, data_dir, MOVEMENT)
    return pairwise_correlations(stats, "game", numeric_features(stats))


def table_profiles(
    spark: SparkSession, data_dir: str, estimate_distinct: bool = False
) -> DataFrame:
    """Profile every column except the row index, per modality and game."""

    def build_profile(stats: DataFrame) -> DataFrame:
        columns = [name for name in stats.columns if name not in ("row_id", "game")]
        return profile_columns(stats, ["game"], columns, estimate_distinct)

    return _for_each_table(spark, data_dir, build_profile)


def numeric_features(stats: DataFrame) -> list[str]:
    """Return the names of the numeric feature columns in a stats table."""
    return numeric_columns(stats, get_feature_columns(stats))


def _for_each_table(
    spark: SparkSession, data_dir: str, build_report: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    return for_each_modality(
        spark, lambda modality: build_report(read_stats(spark, data_dir, modality))
    )
