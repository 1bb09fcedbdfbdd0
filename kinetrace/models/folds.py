"""Out-of-fold scoring with any classifier.

For linear discriminants on low-dimensional vectors, all folds are fitted and scored in the same three passes.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, size

from kinetrace.models.base import Model
from kinetrace.models.discriminant import (
    LinearDiscriminantModel,
    build_linear_discriminant,
)
from kinetrace.models.lineup import Classifier, fit_classifier
from kinetrace.models.moments import MAX_LABELS, label_moments, scatter_matrices
from kinetrace.operators.frames import union_all
from kinetrace.operators.matrices import is_sparse
from kinetrace.session import MAX_BROADCAST_BYTES, map_concurrently, get_setting
from kinetrace.sources.storage import materialise

MAX_FOLDS = 1000

_LABEL_RANGE = 2**31
# Enough (fold, label) pairs for 100 folds at the maximum label count.
_MAX_PAIRS = 100 * MAX_LABELS


@dataclass(frozen=True)
class OutOfFoldModel(Model):
    """Scores each row with the model that was fitted without the row's fold."""

    fold_column: str
    models: dict[int, LinearDiscriminantModel]

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        folds, vectors = features[:, 0], features[:, 1:]
        result = np.zeros((len(features), len(self.labels)))
        for fold in np.unique(folds):
            model = self.models[int(fold)]
            indices = np.ix_(folds == fold, np.isin(self.labels, model.labels))
            result[indices] = model.probabilities(vectors[folds == fold])
        return result

    def with_probabilities(self, rows: DataFrame) -> DataFrame:
        features_with_fold = expr(
            f"array_prepend(features, double({self.fold_column}))"
        )
        scored_df = Model.with_probabilities(
            self, rows.withColumn("features", features_with_fold)
        )
        return scored_df.withColumn(
            "features", expr("slice(features, 2, size(features))")
        )


def score_out_of_fold(
    rows: DataFrame, fold_column: str, classifier: Classifier | str
) -> DataFrame:
    """Score every row as ``Model.score`` does, with ``classifier`` fitted on the rows of all other folds.

    ``features`` may be sparse and of any dimension. Rows with a null fold are excluded from training and scoring.
    With fewer than two folds, no rows are scored. Raises ``ValueError`` for more than ``MAX_FOLDS`` folds.
    """
    fold = col(fold_column)
    rows = rows.where(fold.isNotNull())
    folds = sorted(
        fold_id for fold_id, in rows.select(fold).distinct().take(MAX_FOLDS + 1)
    )
    if len(folds) > MAX_FOLDS:
        raise ValueError(f"More than {MAX_FOLDS} folds")
    if len(folds) < 2:
        return fit_classifier(classifier, rows.limit(0)).score(rows)
    if classifier == "linear_discriminant" and _can_collect_scatter_matrices(
        rows, len(folds)
    ):
        return fit_out_of_fold(rows, fold_column).score(rows)

    def score_fold(fold_id: int) -> DataFrame:
        # Materialise the scores so each model can be released instead of holding all of them in memory.
        model = fit_classifier(classifier, rows.where(fold != fold_id))
        return materialise(model.score(rows.where(fold == fold_id)), "fold-scores")

    return union_all(map_concurrently(rows.sparkSession, score_fold, folds))


def fit_out_of_fold(rows: DataFrame, fold_column: str) -> OutOfFoldModel:
    """Fit one linear discriminant per value of the integer ``fold_column``, holding out that fold.

    Spark computes the moments of every (fold, label) pair once; each fit merges those of the
    other folds. With fewer than two folds, the model scores no rows.
    """
    pairs_df = rows.withColumn(
        "pair", col(fold_column).cast("bigint") * _LABEL_RANGE + col("label")
    )
    moments = label_moments(pairs_df, "pair", _MAX_PAIRS)
    folds, labels = np.divmod(moments.labels, _LABEL_RANGE)
    fold_ids, fold_idx = np.unique(folds, return_inverse=True)
    if len(fold_ids) < 2:
        return OutOfFoldModel(labels[:0], fold_column, {})
    scatters = scatter_matrices(
        pairs_df.withColumn("class_no", col("pair")),
        moments.means,
        fold_idx,
        moments.labels,
    )

    models = {}
    for held_out, fold in enumerate(fold_ids.tolist()):
        is_train = fold_idx != held_out
        train_labels, classes = np.unique(labels[is_train], return_inverse=True)
        counts = np.bincount(classes, moments.counts[is_train])
        means = np.zeros((len(train_labels), moments.means.shape[1]))
        np.add.at(
            means, classes, moments.means[is_train] * moments.counts[is_train, None]
        )
        means /= counts[:, None]
        offsets = moments.means[is_train] - means[classes]
        scatter = (
            np.delete(scatters, held_out, axis=0).sum(axis=0)
            + (offsets.T * moments.counts[is_train]) @ offsets
        )
        models[fold] = build_linear_discriminant(train_labels, counts, means, scatter)
    return OutOfFoldModel(np.unique(labels), fold_column, models)


def _can_collect_scatter_matrices(rows: DataFrame, fold_count: int) -> bool:
    """Return whether the features are dense and the scatter matrices of all folds fit within the broadcast limit."""
    if is_sparse(rows):
        return False
    [feature_count] = rows.select(size("features")).first()
    return 8 * fold_count * feature_count**2 <= get_setting(
        rows.sparkSession, MAX_BROADCAST_BYTES
    )
