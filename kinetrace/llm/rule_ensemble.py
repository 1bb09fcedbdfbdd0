"""Fit a sparse rule ensemble (RuleFit; Friedman and Popescu, 2008) to a bounded sample of text statistics."""

from collections.abc import Iterator

import numpy as np

from kinetrace.llm.conditions import (
    Condition,
    Conjunction,
    simplify_conjunction,
    choose_threshold,
)
from kinetrace.llm.text_statistics import FEATURES

_LEARNING_RATE = 0.3
_MIN_LEAF_ROWS = 2
_TOLERANCE = 1e-6
# Gains within this relative tolerance are treated as ties, to allow for floating-point rounding.
_TIE_TOLERANCE = 1e-10


def extract_tree_rules(
    x: np.ndarray, y: np.ndarray, trees: int, depth: int, seed: int
) -> dict[Conjunction, np.ndarray]:
    """Fit gradient-boosted trees and map each node's path to a mask of the rows of ``x`` that it covers.

    Each tree uses a random half of the features. Paths covering the same rows are deduplicated, keeping the first.
    """
    rng = np.random.default_rng(seed)
    margin = np.full(len(y), log_odds(y))
    rules_by_mask: dict[bytes, tuple[Conjunction, np.ndarray]] = {}
    for _ in range(trees):
        p = _sigmoid(margin)
        features = np.sort(rng.permutation(x.shape[1])[: (x.shape[1] + 1) // 2])
        for path, mask, is_leaf in _nodes(
            x, y - p, features, (), np.ones(len(y), bool), depth
        ):
            if path:
                rules_by_mask.setdefault(
                    np.packbits(mask).tobytes(), (simplify_conjunction(path), mask)
                )
            if is_leaf:
                margin[mask] += (
                    _LEARNING_RATE
                    * (y - p)[mask].sum()
                    / ((p * (1 - p))[mask].sum() + 1)
                )
    return dict(rules_by_mask.values())


def fit_lasso_logistic(
    design: np.ndarray, y: np.ndarray, penalties: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the intercept and weights that minimise the mean log loss plus ``penalties @ abs(weights)``.

    Columns enter the active set when their gradient exceeds their penalty. Each Newton step is solved
    on that set by coordinate descent, followed by a backtracking line search that halves the step.
    """
    design = np.column_stack([np.ones(len(y)), design])
    penalties, weights = np.append(0, penalties), np.zeros(design.shape[1])
    weights[0] = log_odds(y)

    def objective(candidate: np.ndarray) -> float:
        margin = design @ candidate
        return np.mean(np.logaddexp(0, margin) - y * margin) + penalties @ np.abs(
            candidate
        )

    while True:
        p = _sigmoid(design @ weights)
        gradient = design.T @ (p - y) / len(y)
        kkt_violation = np.where(weights == 0, np.abs(gradient) - penalties, np.inf)
        active = np.argsort(-kkt_violation, kind="stable")[
            : min(np.sum(kkt_violation > 0), np.count_nonzero(weights) + 10)
        ]
        active_columns = design[:, active]
        hessian = (
            active_columns.T
            @ (active_columns * np.maximum(p * (1 - p), 1e-6)[:, None])
            / len(y)
        )
        step = np.zeros_like(weights)
        step[active] = _coordinate_descent(
            hessian, gradient[active], weights[active], penalties[active]
        )
        prev_loss = objective(weights)
        while (new_loss := objective(weights + step)) > prev_loss:
            step /= 2
        weights += step
        if prev_loss - new_loss < _TOLERANCE**2:
            return float(weights[0]), weights[1:]


def log_odds(y: np.ndarray) -> float:
    """Return the log odds of label 1, with a pseudo-count of 0.5 per class to keep the result finite."""
    return float(np.log((y.sum() + 0.5) / (len(y) - y.sum() + 0.5)))


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margin))


def _nodes(
    x: np.ndarray,
    residual: np.ndarray,
    features: np.ndarray,
    path: Conjunction,
    mask: np.ndarray,
    depth: int,
) -> Iterator[tuple[Conjunction, np.ndarray, bool]]:
    """Grow a regression tree on ``residual``, yielding ``(path, mask, is_leaf)`` for each node."""
    split = (
        _find_best_split(x[mask], residual[mask], features)
        if len(path) < depth
        else None
    )
    yield path, mask, split is None
    if split:
        feature, threshold = split
        for at_least in (True, False):
            child_path = (
                *path,
                Condition(list(FEATURES)[feature], at_least, threshold),
            )
            child_mask = mask & ((x[:, feature] >= threshold) == at_least)
            yield from _nodes(x, residual, features, child_path, child_mask, depth)


def _find_best_split(
    x: np.ndarray, residual: np.ndarray, features: np.ndarray
) -> tuple[int, float] | None:
    """Return the feature and threshold that most reduce the squared error, taking the first of each on ties."""
    left_sizes = np.arange(_MIN_LEAF_ROWS, len(x) - _MIN_LEAF_ROWS + 1)
    best_split, best_gain = None, _TOLERANCE**2
    for feature in features if len(left_sizes) else ():
        order = np.argsort(x[:, feature], kind="stable")
        values = x[order, feature]
        sums = np.cumsum(residual[order] - residual.mean())
        gains = np.where(
            values[left_sizes - 1] < values[left_sizes],
            sums[left_sizes - 1] ** 2 / (left_sizes * (len(x) - left_sizes)),
            0,
        )
        if gains.max() > best_gain * (1 + _TIE_TOLERANCE):
            split_index = left_sizes[
                (gains >= gains.max() * (1 - _TIE_TOLERANCE)).argmax()
            ]
            best_gain = gains.max()
            best_split = int(feature), choose_threshold(
                float(values[split_index - 1]), float(values[split_index])
            )
    return best_split


def _coordinate_descent(
    hessian: np.ndarray,
    gradient: np.ndarray,
    initial_weights: np.ndarray,
    penalties: np.ndarray,
    max_iter: int = 100,
) -> np.ndarray:
    """Return a step from ``initial_weights`` towards the minimum of the L1-penalised quadratic model."""
    weights = initial_weights.copy()
    current_gradient = gradient.copy()
    for _ in range(max_iter):
        max_delta = 0.0
        for j, curvature in enumerate(hessian.diagonal().tolist()):
            rho = weights[j] * curvature - current_gradient[j]
            delta = (
                np.sign(rho) * max(abs(rho) - penalties[j], 0) / curvature - weights[j]
            )
            weights[j] += delta
            current_gradient += hessian[j] * delta
            max_delta = max(max_delta, abs(delta))
        if max_delta < _TOLERANCE:
            break
    return weights - initial_weights
