"""Labelled feature vectors with a temporal split, and exploratory analysis before model fitting."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    count_if,
    expr,
    lit,
    posexplode,
    var_pop,
)

from kinetrace.functions import sql_text
from kinetrace.models.moments import label_moments, mean_vectors
from kinetrace.operators.cleaning import Cleaning
from kinetrace.operators.frames import finite_values, for_each_modality, local_table
from kinetrace.operators.labels import subject_labels
from kinetrace.operators.matrices import map_matrix
from kinetrace.operators.splits import (
    SPLITS,
    TRAIN,
    TrainingSet,
    assemble_features,
    repartition_small_table,
    temporal_split,
)
from kinetrace.plans.cleaning import FittedStats, labelled_rows
from kinetrace.plans.profiles import numeric_features
from kinetrace.sources.storage import new_output
from kinetrace.sources.tables import read_stats, read_table
from kinetrace.study import FAST, GAMES, MOVEMENT, TRAFFIC, Modality

_VECTOR_KEYS = ["row_id", "id_path", "label", "minute_no", "split"]


def training_set(fitted: FittedStats) -> TrainingSet:
    """Build cleaned feature vectors from the labelled rows and assign their splits, without writing them."""
    labelled = labelled_rows(fitted.stats, fitted.labels).withColumn(
        "split", fitted.split
    )
    cleaned = fitted.cleaning.apply(
        labelled, col("game"), fitted.features, _VECTOR_KEYS
    )
    return TrainingSet(
        assemble_features(cleaned, fitted.features, _VECTOR_KEYS), fitted.features
    )


def write_training_set(fitted: FittedStats, output: str | None = None) -> TrainingSet:
    """Write the training set partitioned by split, so each fit reads only the rows it needs."""
    dataset = training_set(fitted)
    df = repartition_small_table(
        dataset.rows, sum(map(fitted.cleaning.row_count, GAMES)), "row_id"
    )
    with new_output(df.sparkSession, "training-set", output) as output_dir:
        return TrainingSet(df, dataset.feature_names).save(output_dir)


def prepare_training_set(
    spark: SparkSession, data_dir: str, modality: Modality, output: str | None = None
) -> TrainingSet:
    """Clean, split and write the summary statistics for ``modality``."""
    return write_training_set(FittedStats.read(spark, data_dir, modality), output)


def movement_training_sets(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Assemble and split the movement vectors. Writes ``vectors`` and ``feature_names``."""
    return prepare_training_set(spark, data_dir, MOVEMENT, output).rows.drop("id_path")


def traffic_training_sets(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Assemble and split the traffic vectors. Writes ``vectors`` and ``feature_names``."""
    return prepare_training_set(spark, data_dir, TRAFFIC, output).rows.drop("id_path")


def split_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report row, feature and participant counts and the minute range per split, including empty splits."""

    def summarise_splits(modality: Modality) -> DataFrame:
        fitted = FittedStats.read(spark, data_dir, modality)
        labelled = labelled_rows(fitted.stats, fitted.labels)
        split_stats = (
            labelled.groupBy(fitted.split.alias("split"), "label")
            .agg(
                *map(
                    expr,
                    (
                        "count(*) AS n",
                        "min(minute_no) AS low",
                        "max(minute_no) AS high",
                    ),
                )
            )
            .withColumn(
                "is_seen",
                F.max(col("split") == TRAIN).over(Window.partitionBy("label")),
            )
            .groupBy("split")
            .agg(
                F.sum("n").alias("row_count"),
                count("*").alias("label_count"),
                count_if(~col("is_seen")).alias("unseen_labels"),
                F.min("low").alias("first_minute"),
                F.max("high").alias("last_minute"),
            )
        )
        return (
            local_table(spark, zip(SPLITS), "split string")
            .join(split_stats, "split", "left")
            .fillna(0, ["row_count", "label_count", "unseen_labels"])
            .selectExpr(
                "split",
                "row_count",
                f"{len(fitted.features)} AS feature_count",
                "* EXCEPT (split, row_count)",
            )
        )

    return for_each_modality(spark, summarise_splits)


def scale_on_train_only(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Min-max scale the traffic features, fitting on the train split only to avoid data leakage.

    Saves the fitted scaler as ``scaling`` and applies the saved copy to all splits, without clipping.
    """
    stats = read_stats(spark, data_dir, TRAFFIC).where(col("game").isin(*GAMES))
    labelled = labelled_rows(
        stats, subject_labels(read_table(spark, data_dir, "participants"))
    )
    labelled = labelled.withColumn("split", temporal_split(labelled))
    scaler = Cleaning.fit(
        labelled.where(col("split") == TRAIN), lit(TRAIN), numeric_features(stats)
    )
    with new_output(spark, "train-scaling", output) as output_dir:
        scaler.save(f"{output_dir}/scaling")

    loaded_scaler = Cleaning.load(spark, f"{output_dir}/scaling")
    ranges = loaded_scaler.profile().withColumnRenamed("column_name", "feature")
    return (
        finite_values(labelled, ["row_id", "split"], loaded_scaler.kept(TRAIN))
        .join(broadcast(ranges), "feature")
        .selectExpr(
            "row_id",
            "split",
            "feature",
            "(value - min_value) / (max_value - min_value) AS value",
            "coalesce(value < min_value OR value > max_value, false) AS out_of_range",
        )
    )


def feature_separability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score features by the between-participant share of their training variance (one-way ANOVA)."""

    def compute_anova(modality: Modality) -> DataFrame:
        dataset = prepare_training_set(spark, data_dir, modality)
        feature_names_sql = sql_text.sql_string_array(dataset.feature_names)
        grand_mean_sql = (
            "sum(n * mean) OVER (PARTITION BY pos) / sum(n) OVER (PARTITION BY pos)"
        )
        return (
            dataset.split(TRAIN)
            .select("label", posexplode("features"))
            .groupBy("pos", "label")
            .agg(
                count("*").alias("n"),
                avg("col").alias("mean"),
                var_pop("col").alias("variance"),
                F.min("col").alias("low"),
                F.max("col").alias("high"),
            )
            .withColumn("offset", col("mean") - expr(grand_mean_sql))
            .groupBy("pos")
            .agg(
                expr("sum(n * offset * offset) AS among"),
                expr("sum(n * variance) AS within"),
                expr("count(*) AS labels"),
                expr("sum(n) AS n"),
                expr("min(low) < max(high) AS varies"),
                expr("bool_or(low < high) AS varies_within"),
            )
            .selectExpr(
                f"{feature_names_sql}[pos] AS feature",
                "IF(varies, try_divide(among, among + within), NULL) AS between_share",
                "IF(varies_within, try_divide(among * (n - labels), within * (labels - 1)), NULL) AS f_score",
            )
        )

    return for_each_modality(spark, compute_anova)


def link_subjects_across_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each participant's fast-game movement centroid is nearest to their own slow-game centroid."""
    dataset = prepare_training_set(spark, data_dir, MOVEMENT)
    slow_moments = label_moments(dataset.split(TRAIN))
    slow_centroids = slow_moments.means

    def compute_distances(fast_centroids: np.ndarray) -> np.ndarray:
        return np.stack(
            [
                np.linalg.norm(fast_centroids - centroid, axis=1)
                for centroid in slow_centroids
            ],
            axis=1,
        )

    labels_sql = sql_text.sql_array(slow_moments.labels, "int")
    return (
        mean_vectors(dataset.split(FAST).where(lit(len(slow_centroids) > 0)))
        .select(
            "label",
            map_matrix(compute_distances, "features").alias("distance"),
            expr(f"{labels_sql} AS other"),
        )
        .selectExpr("label", "sort_array(arrays_zip(distance, other)) AS ranked")
        .selectExpr(
            "*", "int(nullif(array_position(ranked.other, label), 0)) AS own_rank"
        )
        .selectExpr(
            "label",
            "ranked[0].other AS nearest_label",
            "ranked[0].distance AS nearest_distance",
            "own_rank",
            "ranked[own_rank - 1].distance AS own_distance",
            "ranked[0].other = label AS is_linked",
        )
    )
