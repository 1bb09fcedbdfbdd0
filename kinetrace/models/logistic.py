"""Multinomial logistic regression that needs few passes over large datasets.

The L2 penalty stays fixed as the row count grows, so plain L-BFGS needs more and more passes. To avoid
this, the executors periodically aggregate an approximate Hessian of the loss, which preconditions the steps.
"""

import math
import warnings

import numpy as np

from kinetrace.models.base import SEED, LinearModel, TrainRows, softmax
from kinetrace.models.blocks import Blocks
from kinetrace.models.lbfgs import Point, Preconditioner, descend
from kinetrace.operators.matrices import (
    Matrix,
    to_dense,
    non_empty_columns,
    from_picklable,
    rows_per_batch,
    to_picklable,
)

_BLOCK_ROWS = 4096
_CURVATURE_CELLS = 1 << 20
_HISTORY_CELLS = 1 << 23
_MAX_HISTORY_SIZE = 100
# Rows with a per-class curvature below this are sampled proportionally. This affects the steps, not the optimum.
_LOW_CURVATURE = 0.05


def minimise_log_loss(
    train: TrainRows, penalty: float, max_iterations: int, tolerance: float = 1e-6
) -> LinearModel:
    """Run preconditioned L-BFGS until the predicted decrease in total loss is within ``tolerance``."""
    moments = train.moments
    feature_count = train.feature_count
    class_count = len(train.labels)
    # The intercepts are the last row of the weights.
    penalties = np.append(np.full(feature_count, penalty), 0)[:, None]
    ranked_features = np.argsort(
        -moments.total_variances - np.square(moments.priors @ moments.means),
        kind="stable",
    )
    top_features = np.sort(
        ranked_features[: math.isqrt(_CURVATURE_CELLS // class_count)]
    )
    history_size = int(
        np.clip(_HISTORY_CELLS // (feature_count * class_count), 10, _MAX_HISTORY_SIZE)
    )

    block_rows = min(_BLOCK_ROWS, rows_per_batch(feature_count + class_count))
    with Blocks(
        train,
        lambda features, classes: (to_picklable(features), classes),
        block_rows=block_rows,
    ) as blocks:

        def objective(weights: np.ndarray) -> Point:
            sums = blocks.sum(
                lambda packed, classes: _loss_and_gradient(
                    weights, from_picklable(packed), classes
                )
            )
            l2_grad = penalties * weights
            return Point(
                weights,
                sums[0] + np.vdot(l2_grad, weights) / 2,
                sums[1:].reshape(weights.shape) + l2_grad,
            )

        point = objective(
            np.vstack([np.zeros((feature_count, class_count)), np.log(moments.priors)])
        )
        precondition = _preconditioner(blocks, point.weights, top_features, penalty)
        for iteration, point in enumerate(
            descend(objective, point, lambda g: precondition(g), history_size), start=1
        ):
            if np.vdot(point.gradient, precondition(point.gradient)) <= tolerance:
                break
            if iteration == max_iterations:
                warnings.warn(
                    f"Logistic regression did not converge in {iteration} steps",
                    RuntimeWarning,
                    stacklevel=3,
                )
                break
            if math.isqrt(iteration) ** 2 == iteration:
                precondition = _preconditioner(
                    blocks, point.weights, top_features, penalty
                )
    return LinearModel(train.labels, point.weights[:-1], point.weights[-1])


def cross_entropy(logits: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """Return the loss of each sample. ``logits`` has a row per class and is overwritten with the loss gradient."""
    target_indices = classes, np.arange(len(classes))
    logits -= logits.max(axis=0)
    target_logits = logits[target_indices]
    exp_sums = np.exp(logits, out=logits).sum(axis=0)
    logits *= 1 / exp_sums
    logits[target_indices] -= 1
    return np.log(exp_sums) - target_logits


def _loss_and_gradient(
    weights: np.ndarray, features: Matrix, classes: np.ndarray
) -> np.ndarray:
    (columns, values), gradient = non_empty_columns(features), np.zeros(weights.shape)
    logit_grads = weights[columns].T @ values.T
    logit_grads += weights[-1, :, None]
    loss = cross_entropy(logit_grads, classes).sum()
    gradient[columns], gradient[-1] = (logit_grads @ values).T, logit_grads.sum(axis=1)
    return np.append(loss, gradient)


def _preconditioner(
    blocks: Blocks, weights: np.ndarray, top_features: np.ndarray, penalty: float
) -> Preconditioner:
    """Build a per-class inverse Hessian preconditioner: dense for ``top_features`` and the intercept, else diagonal."""
    class_count = weights.shape[1]
    dense_indices = np.append(top_features, len(weights) - 1)

    def compute_hessian(packed: np.ndarray | tuple, classes: np.ndarray) -> np.ndarray:
        features = from_picklable(packed)
        (columns, values), diagonal = non_empty_columns(features), np.zeros(
            weights.shape
        )
        probabilities = softmax(
            weights[columns].T @ values.T + weights[-1, :, None], axis=0
        )
        curvatures = probabilities * (1 - probabilities)
        diagonal[columns] = (curvatures @ np.square(values)).T
        design = np.column_stack(
            [to_dense(features, top_features), np.ones(len(classes))]
        )
        cutoffs = _LOW_CURVATURE * np.random.default_rng(SEED).random(len(classes))
        factors = (
            design[h > cutoffs]
            * np.sqrt(np.maximum(h[h > cutoffs, None], _LOW_CURVATURE))
            for h in curvatures
        )
        return np.concatenate(
            [diagonal, *(factor.T @ factor for factor in factors)], axis=None
        )

    (diagonal, dense_hessians), damping = (
        np.split(blocks.sum(compute_hessian), [weights.size]),
        penalty or 1.0,
    )
    diagonal = diagonal.reshape(weights.shape) + damping
    eigvals, eigvecs = np.linalg.eigh(
        dense_hessians.reshape(class_count, len(dense_indices), len(dense_indices))
    )
    inverses = eigvecs / (np.maximum(eigvals, 0) + damping)[:, None] @ eigvecs.mT

    def precondition(gradient: np.ndarray) -> np.ndarray:
        step = gradient / diagonal
        step[dense_indices] = (inverses @ gradient[dense_indices].T[..., None])[
            ..., 0
        ].T
        # Centre across classes: a common offset leaves the probabilities unchanged and only adds to the penalty.
        return step - step.mean(axis=1, keepdims=True)

    return precondition
