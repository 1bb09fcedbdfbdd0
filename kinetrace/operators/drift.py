"""Measure the distribution drift of each feature between the two games."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, when

from kinetrace.operators.frames import Lookup, finite_values, local_table
from kinetrace.operators.ranking import running_totals
from kinetrace.study import FAST, GAMES, SLOW


def game_shift(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute per-game counts and means, and two drift metrics, for each numeric feature.

    ``ks_distance`` is the exact two-sample Kolmogorov-Smirnov statistic. ``outside_share`` is the
    fraction of fast-game values outside the slow game's range.
    """
    long_df = finite_values(df.where(col("game").isin(*GAMES)), ["game"], features)
    long_df = long_df.where(col("value").isNotNull())
    slow_value, fast_value = (
        when(col("game") == game, col("value")) for game in (SLOW, FAST)
    )
    feature_stats = Lookup.of(
        long_df.groupBy("feature").agg(
            count(slow_value).alias("slow_count"),
            count(fast_value).alias("fast_count"),
            avg(slow_value).alias("slow_mean"),
            avg(fast_value).alias("fast_mean"),
            F.min(slow_value).alias("slow_min"),
            F.max(slow_value).alias("slow_max"),
        ),
        "shift-overview",
    )
    max_values_per_feature = (
        feature_stats.rows.selectExpr("max(slow_count + fast_count)").first()[0] or 0
    )

    value_counts = long_df.groupBy("feature", "value").agg(
        count(slow_value).alias("slow_so_far"),
        count(fast_value).alias("fast_so_far"),
        count(fast_value).alias("fast_here"),
    )
    cumulative_counts = running_totals(
        value_counts,
        ["feature"],
        "value",
        ["slow_so_far", "fast_so_far"],
        max_values_per_feature,
    )
    drift_metrics = (
        cumulative_counts.join(
            feature_stats.side.where("slow_count > 0 AND fast_count > 0"), "feature"
        )
        .groupBy("feature")
        .agg(
            expr(
                "max(abs(slow_so_far / slow_count - fast_so_far / fast_count)) AS ks_distance"
            ),
            expr(
                "sum(IF(value BETWEEN slow_min AND slow_max, 0, fast_here)) / max(fast_count)"
            ).alias("outside_share"),
        )
    )
    return (
        local_table(df.sparkSession, zip(features), "feature string")
        .join(feature_stats.side.drop("slow_min", "slow_max"), "feature", "left")
        .join(drift_metrics, "feature", "left")
        .fillna(0, ["slow_count", "fast_count"])
    )
