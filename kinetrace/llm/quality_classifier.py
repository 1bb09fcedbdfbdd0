"""Score document quality with a few weighted rules over text statistics, evaluated as one column expression."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, broadcast, col, exp, expr, lit, when, xxhash64

from kinetrace.llm.conditions import Conjunction, describe, conjunction_to_column
from kinetrace.llm.corpus import (
    in_fold,
    read_documents,
    read_quality_labels,
    clean_labels,
    wrap_in_struct,
)
from kinetrace.llm.rule_ensemble import fit_lasso_logistic, log_odds, extract_tree_rules
from kinetrace.llm.text_statistics import FEATURES, with_statistics

ACCEPT_THRESHOLD = 0.3


@dataclass(frozen=True)
class QualityClassifier:
    """Logistic regression over rule features: each matching rule adds its weight to the intercept."""

    intercept: float
    weights: dict[Conjunction, float]

    def __str__(self) -> str:
        lines = (
            f"{weight:+.2f} if {describe(rule)}"
            for rule, weight in self.weights.items()
        )
        return "\n".join([f"{self.intercept:+.2f}", *lines])

    def probability(self) -> Column:
        """Return the probability of label 1 as an expression over the ``with_statistics`` columns."""
        terms = (
            when(conjunction_to_column(rule), weight).otherwise(0.0)
            for rule, weight in self.weights.items()
        )
        return 1 / (1 + exp(-sum(terms, lit(self.intercept))))

    def score(self, docs: DataFrame) -> DataFrame:
        """Add the text statistics and ``score``. A null text is treated as empty, with all statistics 0.

        Existing columns with the same names are overwritten. Duplicate rows get the same score,
        and empty input returns no rows.
        """
        return with_statistics(docs).withColumn("score", self.probability())

    def accepted(
        self, docs: DataFrame, min_score: float = ACCEPT_THRESHOLD
    ) -> DataFrame:
        """Filter to rows that score at least ``min_score``, keeping only the input columns."""
        return (
            self.score(wrap_in_struct(docs))
            .where(col("score") >= min_score)
            .select("row.*")
        )


def fit_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    max_train_rows: int = 20_000,
    trees: int = 30,
    depth: int = 3,
    penalty: float = 0.03,
    seed: int = 0,
) -> QualityClassifier:
    """Extract candidate rules from boosted trees, then select and weight a sparse subset with the lasso.

    Training uses the statistics of at most ``max_train_rows`` labelled documents, sampled by a hash of
    their id. Each rule's L1 penalty is ``penalty / sqrt(n_rows)``, scaled up for longer rules.
    With fewer than two label classes, the model has no rules and every text gets the same score.
    Ties in computed split gain go to the earlier feature in ``FEATURES``, then to the lower threshold.
    """
    hash_order = [xxhash64("doc_id", lit(seed)), "doc_id"]
    matched_labels = clean_labels(labels).join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    sampled_labels = matched_labels.orderBy(*hash_order).limit(max_train_rows)
    statistics = with_statistics(
        docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    )
    features = statistics.select(
        "doc_id", "label", array(*map(expr, FEATURES.values())).alias("x")
    )
    sample = features.orderBy(*hash_order, "x").limit(max_train_rows).collect()
    x = np.array([row.x for row in sample])
    y = np.array([row.label for row in sample], float)
    rules = extract_tree_rules(x, y, trees, depth, seed) if 0 < y.sum() < len(y) else {}
    if not rules:
        return QualityClassifier(log_odds(y), {})
    penalties = (
        penalty / np.sqrt(len(y)) * np.array([len(rule) for rule in rules]) ** 0.25
    )
    intercept, weights = fit_lasso_logistic(
        np.column_stack(list(rules.values())), y, penalties
    )
    return QualityClassifier(
        intercept,
        {rule: float(weight) for rule, weight in zip(rules, weights) if weight},
    )


def fit_on_training_labels(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> QualityClassifier:
    """Fit a classifier on ``docs``, excluding the labels in the held-out fold (one of five)."""
    return fit_quality_classifier(
        docs, read_quality_labels(spark, data_dir).where(~_is_held_out())
    )


def document_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, its predicted label and whether it was held out from training."""
    docs = read_documents(spark, data_dir)
    scored = fit_on_training_labels(spark, docs, data_dir).score(docs)
    predicted = (col("score") >= ACCEPT_THRESHOLD).cast("int").alias("predicted")
    return scored.select("doc_id", _is_held_out().alias("held_out"), "score", predicted)


def _is_held_out() -> Column:
    return in_fold(0, 5)
