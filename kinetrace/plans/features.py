"""Build per-sample signals and per-bucket feature tables from the sample tables."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lower, map_filter

from kinetrace.functions.buckets import STUDY_BUCKETS, TimeBuckets
from kinetrace.functions.sql_text import quoted
from kinetrace.operators.frames import Lookup, for_each_modality
from kinetrace.operators.signals import (
    TRAFFIC_SIGNALS,
    add_movement_signals,
    add_traffic_signals,
    bucketed_signals,
    order_by_time,
    deduplicate_samples,
)
from kinetrace.operators.summaries import (
    Summary,
    count_column,
    count_columns,
    fit_vocabulary,
    stack_statistics,
    statistic_columns,
    summarise,
)
from kinetrace.plans.catalog import accepted_recordings
from kinetrace.sources.storage import materialise, new_output, write_table
from kinetrace.sources.tables import read_all_columns, read_samples
from kinetrace.study import DIRECTIONS, MOVEMENT, TRAFFIC, Modality

BUCKET_KEYS = ["recording_id", "bucket_no", "minute_no", "game", "subject"]
DIRECTION_COUNTS = [count_column("direction", direction) for direction in DIRECTIONS]
TRAFFIC_FEATURES = [
    *statistic_columns(TRAFFIC.channels),
    *(f"{name}_mode" for name in TRAFFIC.categories),
    *DIRECTION_COUNTS,
]
PACKET_SIGNALS = ["recording_id", "seq", *TRAFFIC.required, *TRAFFIC_SIGNALS]


def movement_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive velocities, accelerations, speeds and device distances for every timestamped sample."""
    samples = order_by_time(read_samples(spark, data_dir, MOVEMENT))
    signals = add_movement_signals(samples).rows
    return signals.selectExpr("recording_id", "seq", "time_s", *MOVEMENT.signals)


def traffic_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the inter-arrival time, byte rate and per-direction running totals for every timestamped packet."""
    packets = order_by_time(read_samples(spark, data_dir, TRAFFIC))
    return add_traffic_signals(packets).rows.select(*PACKET_SIGNALS)


def build_movement_features(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    horizon_minutes: int = 10,
) -> DataFrame:
    """Aggregate poses and derived signals into 10-second buckets; return one row per bucket and channel.

    Writes ``movement_features``, a wide table partitioned by game that also includes categorical features.
    """
    features = _write_feature_table(
        spark, data_dir, MOVEMENT, output, TimeBuckets(horizon_minutes)
    )
    return stack_statistics(features, BUCKET_KEYS, MOVEMENT.channels)


def build_traffic_features(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    horizon_minutes: int = 10,
) -> DataFrame:
    """Aggregate packet sizes, rates and running totals into one wide row per 10-second bucket.

    Writes ``traffic_features``, a wide table partitioned by game with a count for every observed category.
    """
    features = _write_feature_table(
        spark, data_dir, TRAFFIC, output, TimeBuckets(horizon_minutes)
    )
    return features.selectExpr(*BUCKET_KEYS, *TRAFFIC_FEATURES)


def feature_table(
    samples: DataFrame,
    recordings: DataFrame,
    modality: Modality,
    buckets: TimeBuckets = STUDY_BUCKETS,
) -> DataFrame:
    """Build wide features for ``recordings``, aggregating each measurement in ``samples`` according to its type."""
    modality = modality.with_columns(samples.dtypes)
    samples = samples.select("recording_id", "seq", *map(quoted, modality.columns))
    lookup = Lookup.of(recordings, "recordings")
    if lookup.is_small:
        # Filter early to skip computing signals for other recordings. A large catalog is best joined after aggregation.
        samples = samples.join(lookup.side, "recording_id", "left_semi")
    summary = summarise(
        bucketed_signals(samples, modality, buckets=buckets),
        modality.channels,
        modality.categories,
    )
    return pivot_category_counts(
        summary, attach_bucket_metadata(summary.packed(), lookup.side, buckets)
    )


def pivot_category_counts(summary: Summary, packed: DataFrame) -> DataFrame:
    """Materialise ``packed`` summaries and pivot category counts to columns, including unobserved directions."""
    materialised = materialise(packed, "bucket-summaries")
    vocabulary = summary.vocabulary_of(materialised)
    if "direction" not in summary.categories:
        return summary.wide(vocabulary, packed=materialised)
    observed = vocabulary.get("direction", ())
    if observed is not None:
        return summary.wide(
            {**vocabulary, "direction": sorted({*observed, *DIRECTIONS})},
            packed=materialised,
        )
    exprs = count_columns("direction", "direction_counts", DIRECTIONS, absent=0)
    others = map_filter("direction_counts", lambda slug, _: ~slug.isin(*DIRECTIONS))
    return (
        summary.wide(vocabulary, packed=materialised)
        .selectExpr("*", *exprs)
        .withColumn("direction_counts", others)
    )


def attach_bucket_metadata(
    summaries: DataFrame, recordings: DataFrame, buckets: TimeBuckets = STUDY_BUCKETS
) -> DataFrame:
    """Inner join ``summaries`` to ``recordings``, adding each bucket's minute, game and subject."""
    enriched = summaries.withColumn("minute_no", buckets.minute()).join(
        recordings, "recording_id"
    )
    return enriched.selectExpr(*BUCKET_KEYS, f"* EXCEPT ({', '.join(BUCKET_KEYS)})")


def movement_statistics(samples: DataFrame, recordings: DataFrame) -> DataFrame:
    """Compute the nine summary statistics per bucket and movement channel for ``recordings``."""
    summary = summarise(bucketed_signals(samples, MOVEMENT), MOVEMENT.channels)
    return attach_bucket_metadata(summary.statistics(), recordings)


def direction_counts() -> list[Column]:
    """Return aggregate expressions that count packets per direction, matching case-insensitively."""
    direction_aliases = zip(DIRECTIONS, DIRECTION_COUNTS)
    return [
        count_if(lower("direction") == direction).alias(name)
        for direction, name in direction_aliases
    ]


def bucket_category_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mode of every categorical column in each bucket."""
    return for_each_modality(
        spark, lambda modality: _category_summary(spark, data_dir, modality).modes()
    )


def bucket_category_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count category occurrences per bucket, keyed by slug, and return them in long format.

    Writes ``MODALITY_counts`` in long format, and ``MODALITY_counts_wide`` with one column per
    observed slug.
    """
    with new_output(spark, "category-counts", output) as output_dir:

        def write_counts(modality: Modality) -> DataFrame:
            path, summary = f"{output_dir}/{modality.name}_counts", _category_summary(
                spark, data_dir, modality
            )
            summary = replace(
                summary,
                tallies=[materialise(df, "category-tallies") for df in summary.tallies],
            )
            counts = write_table(summary.counts(), path)
            mode_columns = (f"{name}_mode" for name in modality.categories)
            write_table(
                summary.wide(fit_vocabulary(counts)).drop(*mode_columns), f"{path}_wide"
            )
            return counts

        return for_each_modality(spark, write_counts)


def _write_feature_table(
    spark: SparkSession,
    data_dir: str,
    modality: Modality,
    output: str | None,
    buckets: TimeBuckets,
) -> DataFrame:
    samples = read_all_columns(spark, data_dir, modality)
    recordings = accepted_recordings(spark, data_dir, modality)
    with new_output(spark, "features", output) as output_dir:
        features = feature_table(samples, recordings, modality, buckets)
        return write_table(features, f"{output_dir}/{modality.name}_features", ["game"])


def _category_summary(
    spark: SparkSession, data_dir: str, modality: Modality
) -> Summary:
    samples = read_samples(spark, data_dir, modality).where(
        col("time_s") < STUDY_BUCKETS.end_s
    )
    projected = samples.select("recording_id", "seq", "time_s", *modality.categories)
    deduplicated = deduplicate_samples(order_by_time(projected))
    within_horizon = deduplicated.with_rows(
        deduplicated.rows.where(STUDY_BUCKETS.inside())
    )
    return summarise(within_horizon, [], modality.categories)
