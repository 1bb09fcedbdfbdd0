"""Single-machine reference implementations of the classifiers, used to validate the Spark jobs."""

from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

Formula = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class Vectors:
    """An in-memory training set, sorted by ``row_id``."""

    rows: pd.DataFrame
    x: np.ndarray

    @classmethod
    def of(cls, df: DataFrame) -> "Vectors":
        rows = df.toArrow().to_pandas().sort_values("row_id", ignore_index=True)
        return cls(rows.drop(columns="features"), np.stack(rows.features))

    def columns(self, feature_indices) -> "Vectors":
        return Vectors(self.rows, self.x[:, feature_indices])

    def score(
        self, classifier: Formula, train_mask: pd.Series | None = None
    ) -> pd.DataFrame:
        """Fit on ``train_mask`` (the train split by default) and return all rows with their predictions."""
        train_mask = (
            self.rows.split == "train" if train_mask is None else train_mask
        ).to_numpy()
        y = self.rows.label.to_numpy()
        labels = np.unique(y[train_mask])
        probs = classifier(self.x[train_mask], y[train_mask], self.x)
        return self.rows.assign(
            prediction=labels[
                (probs >= probs.max(axis=1, keepdims=True) * (1 - 1e-9)).argmax(axis=1)
            ],
            p_prediction=probs.max(axis=1),
            p_label=np.maximum((probs * (y[:, None] == labels)).sum(axis=1), 1e-15),
        )


def accuracy(predictions: pd.DataFrame, split: str) -> float:
    rows = predictions[predictions.split == split]
    return (rows.prediction == rows.label).mean()


def rank_votes(predictions) -> list[tuple[int, int]]:
    """Return (label, vote count) pairs by descending count, breaking ties by lowest label."""
    return sorted(Counter(predictions).items(), key=lambda entry: (-entry[1], entry[0]))


def normalise(log_scores: np.ndarray) -> np.ndarray:
    weights = np.exp(log_scores - log_scores.max(axis=1, keepdims=True))
    return weights / weights.sum(axis=1, keepdims=True)


def _posterior(x, y, log_density: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    groups = [x[y == label] for label in np.unique(y)]
    return normalise(
        np.column_stack([np.log(len(group)) + log_density(group) for group in groups])
    )


def gaussian_bayes(x, y, probes):
    def log_density(group):
        variance = group.var(axis=0) + 1e-9 * x.var(axis=0).max()
        return (
            -(np.log(variance) + (probes - group.mean(axis=0)) ** 2 / variance).sum(
                axis=1
            )
            / 2
        )

    return _posterior(x, y, log_density)


def bernoulli_bayes(x, y, probes):
    def log_density(group):
        p_positive = ((group > 0).sum(axis=0) + 1) / (len(group) + 2)
        return np.log(np.where(probes > 0, p_positive, 1 - p_positive)).sum(axis=1)

    return _posterior(x, y, log_density)


def _half_mahalanobis(deviations, covariance):
    precision = np.linalg.pinv(covariance, rcond=1e-10, hermitian=True)
    return ((deviations @ precision) * deviations).sum(axis=1) / 2


def linear_discriminant(x, y, probes):
    residuals = x - pd.DataFrame(x).groupby(y).transform("mean").to_numpy()
    covariance = residuals.T @ residuals / max(len(x) - len(np.unique(y)), 1)
    return _posterior(
        x, y, lambda group: -_half_mahalanobis(probes - group.mean(axis=0), covariance)
    )


def quadratic_discriminant(x, y, probes):
    def log_density(group):
        residuals = group - group.mean(axis=0)
        covariance = residuals.T @ residuals / max(len(group) - 1, 1) + 0.001 * np.eye(
            x.shape[1]
        )
        half_log_det = np.log(np.linalg.eigvalsh(covariance)).sum() / 2
        return -half_log_det - _half_mahalanobis(
            probes - group.mean(axis=0), covariance
        )

    return _posterior(x, y, log_density)


def pairwise_distances(probes, x):
    return np.array([np.linalg.norm(x - probe, axis=1) for probe in probes])


def nearest_neighbours(x, y, probes):
    neighbour_labels = y[
        pairwise_distances(probes, x).argsort(axis=1, kind="stable")[:, :5]
    ]
    return np.column_stack(
        [(neighbour_labels == label).mean(axis=1) for label in np.unique(y)]
    )


def decision_tree(x, y, path="T") -> list[tuple]:
    """Fit by exhaustive search; return (path, feature, threshold, row count, majority label, its count) per node."""

    def gini_impurity(left_mask):
        child_labels = y[left_mask], y[~left_mask]
        return sum(
            len(labels) - np.square(np.bincount(labels)).sum() / len(labels)
            for labels in child_labels
        ) / len(y)

    node_stats = len(y), *rank_votes(y.tolist())[0]
    midpoints = (
        (values[1:] + values[:-1]) / 2
        for values in map(np.unique, x.T if len(set(y)) > 1 else ())
    )
    splits = [
        (gini_impurity(x[:, i] <= t), i, t)
        for i, thresholds in enumerate(midpoints)
        for t in thresholds
    ]
    if not splits:
        return [(path, None, None, *node_stats)]
    max_impurity = min(splits)[0] + 1e-12
    feature, threshold = next(split[1:] for split in splits if split[0] <= max_impurity)
    child_masks = {"L": x[:, feature] <= threshold, "R": x[:, feature] > threshold}
    descendants = (
        node
        for side, mask in child_masks.items()
        for node in decision_tree(x[mask], y[mask], path + side)
    )
    return [(path, feature, threshold, *node_stats), *descendants]


def logistic_regression(x, y, probes):
    """Fit the exact loss minimiser by Newton's method and return class probabilities for ``probes``."""
    design = np.column_stack([x, np.ones(len(x))])
    targets = y[:, None] == np.unique(y)
    n_classes = targets.shape[1]
    n_coefs = design.shape[1]
    penalty = np.append(np.ones(n_coefs - 1), 0)
    weights = np.zeros((n_classes, n_coefs))
    for _ in range(15):
        p = normalise(design @ weights.T)
        gradient = (p - targets).T @ design + penalty * weights
        blocks = [
            [
                design.T * (p[:, a] * ((a == b) - p[:, b])) @ design
                for b in range(n_classes)
            ]
            for a in range(n_classes)
        ]
        hessian = np.block(blocks) + np.diag(np.tile(penalty, n_classes))
        weights -= (
            np.linalg.pinv(hessian, rcond=1e-12, hermitian=True) @ gradient.ravel()
        ).reshape(weights.shape)
    return normalise(probes @ weights[:, :-1].T + weights[:, -1])


def hinge_objective(weights, x, classes, cost) -> float:
    """Return the soft-margin objective summed over all class pairs."""
    total = 0.0
    for class_a, class_b in combinations(range(weights.shape[1]), 2):
        boundary = weights[:, class_a] - weights[:, class_b]
        margins = np.append(
            x[classes == class_a] @ boundary, -x[classes == class_b] @ boundary
        )
        total += boundary @ boundary / 2 + cost * np.maximum(1 - margins, 0).sum()
    return total


def fit_soft_margin_weights(x, classes, cost) -> np.ndarray:
    """Return the weights that minimise ``hinge_objective``, using dual coordinate ascent."""
    n_classes = classes.max() + 1
    weights = np.zeros((n_classes, x.shape[1]))
    duals = np.zeros((len(x), n_classes))
    pairs = [
        (row, other)
        for row in range(len(x))
        for other in range(n_classes)
        if other != classes[row]
    ]
    for row, other in np.random.default_rng(0).permutation(pairs * 150):
        violation = 1 - x[row] @ (weights[classes[row]] - weights[other])
        delta = np.clip(
            violation * n_classes / (2 * x[row] @ x[row]),
            -duals[row, other],
            cost - duals[row, other],
        )
        duals[row, other] += delta
        weights[classes[row]] += delta / n_classes * x[row]
        weights[other] -= delta / n_classes * x[row]
    return weights.T
