"""Soft-margin SVM with an approximate RBF kernel, trained without building a kernel matrix.

Random Fourier features (Rahimi and Recht, 2007) approximate the kernel, reducing training to a linear
hinge-loss problem for each pair of classes. Each pairwise decision boundary is the difference of two class weight
vectors (Weston and Watkins, 1999), so all pairs are trained in the same passes and the model stays small.
"""

import warnings
from collections import deque
from dataclasses import asdict, dataclass
from typing import NamedTuple

import numpy as np

from kinetrace.models.base import SEED, Model, TrainRows
from kinetrace.models.blocks import Blocks
from kinetrace.models.discriminant import (
    LinearDiscriminantModel,
    build_linear_discriminant,
)
from kinetrace.models.lbfgs import apply_inverse_hessian
from kinetrace.operators.matrices import Matrix

_HISTORY_SIZE = 10


@dataclass(frozen=True)
class KernelSvmModel(LinearDiscriminantModel):
    """Kernel SVM whose per-class margins are calibrated to probabilities by Gaussians fitted to the training margins."""

    frequencies: np.ndarray
    weights: np.ndarray

    def margins(self, features: Matrix) -> np.ndarray:
        """Return one score per class. The difference of two scores is the decision value for that pair."""
        return fourier_features(features, self.frequencies) @ self.weights

    def probabilities(self, features: Matrix) -> np.ndarray:
        return LinearDiscriminantModel.probabilities(self, self.margins(features))


class _Point(NamedTuple):
    """Optimiser state at ``weights``: exact objective, smoothed objective and gradient, and duality gap from smoothing."""

    weights: np.ndarray
    objective: float
    smoothed: float
    gradient: np.ndarray
    rounding_gap: float


def fit_kernel_svm(
    train: TrainRows,
    cost: float = 0.025,
    frequency_count: int = 256,
    tolerance: float = 1e-3,
    max_passes: int = 300,
) -> Model:
    """Fit the SVM by minimising the L2 penalty plus ``cost`` times the hinge loss over all pairs of classes.

    Stops once the duality gap shows that the objective is within a relative ``tolerance`` of its
    minimum. Warns if it has not converged after ``max_passes`` passes over the data.
    """
    moments = train.moments
    pooled_variance = moments.total_variances.mean() + np.var(
        moments.priors @ moments.means
    )
    gamma = 1 / (train.feature_count * pooled_variance) if pooled_variance > 0 else 1.0
    shape = (train.feature_count, frequency_count)
    frequencies = np.random.default_rng(SEED).normal(
        scale=np.sqrt(2 * gamma), size=shape
    )
    class_indices = np.arange(len(train.labels))

    def prepare_block(features: Matrix, classes: np.ndarray):
        return (
            fourier_features(features, frequencies),
            classes[:, None] == class_indices,
        )

    with Blocks(train, prepare_block) as blocks:
        products = blocks.sum(
            lambda transformed, one_hot: transformed.T
            @ np.hstack([transformed, one_hot])
        )
        gram, class_sums = np.hsplit(products, [len(products)])
        weights = _solve_margins(
            blocks, gram, len(class_indices), cost, tolerance, max_passes
        )

    # Margins are linear in the Fourier features, so their moments can be derived from the sums above.
    means = class_sums.T @ weights / moments.counts[:, None]
    scatter = weights.T @ gram @ weights - (means.T * moments.counts) @ means
    calibration = build_linear_discriminant(
        train.labels, moments.counts, means, scatter
    )
    return KernelSvmModel(
        **asdict(calibration), frequencies=frequencies, weights=weights
    )


def fourier_features(features: Matrix, frequencies: np.ndarray) -> np.ndarray:
    """Compute random Fourier features, whose inner products approximate the kernel, and append an intercept column."""
    angles = features @ frequencies
    frequency_count = frequencies.shape[1]
    transformed = np.ones((len(features), 2 * frequency_count + 1))
    np.cos(angles, out=transformed[:, :frequency_count])
    np.sin(angles, out=transformed[:, frequency_count:-1])
    transformed[:, :-1] /= np.sqrt(frequency_count)
    return transformed


def _solve_margins(
    blocks: Blocks,
    gram: np.ndarray,
    class_count: int,
    cost: float,
    tolerance: float,
    max_passes: int,
) -> np.ndarray:
    """Fit the weights with L-BFGS on a smoothed hinge loss, reducing ``smoothing`` whenever it limits the accuracy."""
    # Avoid ``inv``: OpenBLAS 0.3.30 can deadlock in it once the process has forked to start the JVM.
    preconditioner = np.linalg.pinv(
        class_count * np.eye(len(gram)) + 2 * cost * gram, hermitian=True
    )
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=_HISTORY_SIZE)
    smoothing, step_size = 0.1, 1.0
    current = _evaluate(blocks, np.zeros((len(gram), class_count)), cost, smoothing)
    for _ in range(max_passes):
        descent_gap = np.square(current.gradient).sum() / (2 * class_count)
        if descent_gap + current.rounding_gap <= tolerance * current.objective:
            return current.weights
        if descent_gap < current.rounding_gap:
            smoothing /= 4
            current = _evaluate(blocks, current.weights, cost, smoothing)
            continue
        step = -step_size * apply_inverse_hessian(
            current.gradient, history, lambda x: preconditioner @ x
        )
        candidate = _evaluate(blocks, current.weights + step, cost, smoothing)
        if candidate.smoothed <= current.smoothed + 1e-4 * np.vdot(
            current.gradient, step
        ):
            history.append((step, candidate.gradient - current.gradient))
            current, step_size = candidate, 1.0
        else:
            step_size /= 3
    warnings.warn(
        f"The kernel SVM did not converge in {max_passes} passes",
        RuntimeWarning,
        stacklevel=3,
    )
    return current.weights


def _evaluate(
    blocks: Blocks, weights: np.ndarray, cost: float, smoothing: float
) -> _Point:
    def compute_loss_and_gradient(
        transformed: np.ndarray, one_hot: np.ndarray
    ) -> np.ndarray:
        scores = transformed @ weights
        violations = np.maximum(1 + scores - scores[one_hot][:, None], 0) * ~one_hot
        duals = np.minimum(violations / smoothing, 1)
        sums = violations.sum(), np.vdot(duals, violations), np.vdot(duals, duals)
        return np.append(
            sums, transformed.T @ (duals - one_hot * duals.sum(axis=1, keepdims=True))
        )

    (hinge, weighted_hinge, dual_squares), loss_gradient = np.split(
        cost * blocks.sum(compute_loss_and_gradient), [3]
    )
    # The class weight vectors sum to 0, so this equals half the sum of their squared pairwise differences.
    penalty = weights.shape[1] * np.square(weights).sum() / 2
    gradient = weights.shape[1] * weights + loss_gradient.reshape(weights.shape)
    return _Point(
        weights,
        penalty + hinge,
        penalty + weighted_hinge - smoothing * dual_squares / 2,
        gradient,
        hinge - weighted_hinge,
    )
