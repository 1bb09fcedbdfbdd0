"""Compute accuracy, micro-averaged scores, log loss, confusion matrices and votes from scored rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    log,
    sort_array,
    struct,
    when,
)

from kinetrace.operators.frames import Lookup
from kinetrace.operators.splits import SCORED_SPLITS


def count_outcomes(scored_df: DataFrame, keys: Sequence[str] = ("split",)) -> DataFrame:
    """Count rows and sum log loss by ``keys``, label and prediction. All metrics can be derived from these."""
    return scored_df.groupBy(*keys, "label", "prediction").agg(
        count("*").alias("row_count"), F.sum(-log("p_label")).alias("loss")
    )


def compute_metrics(outcomes: DataFrame, keys: Sequence[str] = ("split",)) -> DataFrame:
    """Compute accuracy, micro-averaged precision, recall and F1, and log loss by ``keys``.

    A misclassified row is a false positive for one label and a false negative for another, so
    all three micro-averaged scores equal the accuracy.
    """
    metric_names = ("accuracy", "micro_precision", "micro_recall", "micro_f1")
    return outcomes.groupBy(*keys).agg(
        F.sum("row_count").alias("row_count"),
        _correct_count().alias("correct"),
        *((_correct_count() / F.sum("row_count")).alias(name) for name in metric_names),
        (F.sum("loss") / F.sum("row_count")).alias("log_loss"),
    )


def split_accuracies(scored_df: DataFrame) -> dict[str, float | None]:
    """Return the accuracy of each split, or None for an empty split."""
    is_correct = (col("prediction") == col("label")).cast("double")
    return dict.fromkeys(SCORED_SPLITS) | dict(
        scored_df.groupBy("split").agg(avg(is_correct)).collect()
    )


def confusion_matrix(outcomes: DataFrame) -> DataFrame:
    """Return row counts by split, label and prediction, zero-filled over the labels seen in each split."""
    join_keys = ["split", "label", "prediction"]
    counts = Lookup.of(outcomes.select(*join_keys, "row_count"), "confusions")
    observed_labels = counts.rows.select(
        "split", explode(array("label", "prediction")).alias("label")
    )
    label_pairs = (
        observed_labels.groupBy("split")
        .agg(collect_set("label").alias("labels"))
        .withColumn("label", explode("labels"))
        .select("split", "label", explode("labels").alias("prediction"))
    )
    return label_pairs.join(counts.side, join_keys, "left").fillna(0, ["row_count"])


def label_scores(outcomes: DataFrame) -> DataFrame:
    """Compute precision, recall, F1 and the most common misclassification for each split and label."""
    is_correct = col("label") == col("prediction")
    is_actual = col("own") == col("label")
    is_predicted = col("own") == col("prediction")

    def count_where(condition: Column) -> Column:
        return F.sum(when(condition, col("row_count")).otherwise(0))

    most_common_error = F.min(
        when(is_actual & ~is_correct, struct(-col("row_count"), "prediction"))
    )
    return (
        outcomes.withColumn(
            "own", explode(array_distinct(array("label", "prediction")))
        )
        .groupBy("split", "own")
        .agg(
            count_where(is_actual).alias("true_rows"),
            count_where(is_predicted).alias("predicted_rows"),
            count_where(is_correct).alias("correct"),
            most_common_error["prediction"].alias("mistaken_label"),
        )
        .withColumnRenamed("own", "label")
        .selectExpr(
            "*",
            "try_divide(correct, predicted_rows) AS precision_score",
            "try_divide(correct, true_rows) AS recall_score",
            "2 * correct / (true_rows + predicted_rows) AS f1_score",
        )
    )


def count_votes(scored_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count the ``votes`` for each prediction by ``keys``."""
    return scored_df.groupBy(*keys, "prediction").agg(count("*").alias("votes"))


def majority_vote(
    votes: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return each group's total ``buckets`` and winning ``prediction``, with its ``votes`` and ``margin``.

    Ties go to the lowest label. ``extra_aggs`` are additional aggregations over the vote counts.
    """
    ranking = sort_array(
        collect_list(struct((-col("votes")).alias("behind"), "prediction"))
    )
    return (
        votes.groupBy(*keys)
        .agg(F.sum("votes").alias("buckets"), *extra_aggs, ranking.alias("_ranking"))
        .selectExpr(
            "* EXCEPT (_ranking)",
            "_ranking[0].prediction AS prediction",
            "-_ranking[0].behind AS votes",
            "coalesce(get(_ranking, 1).behind, 0) - _ranking[0].behind AS margin",
        )
    )


def _correct_count() -> Column:
    return F.sum(when(col("label") == col("prediction"), col("row_count")).otherwise(0))
