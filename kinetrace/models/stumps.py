"""Multiclass AdaBoost with decision stumps (SAMME: Zhu, Zou, Rosset and Hastie, 2009).

Each stump takes one pass to aggregate a weighted histogram. Row weights are recomputed from the
stumps fitted so far instead of being stored, so there is no growing lineage to truncate.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from kinetrace.models.base import Model, TrainRows, to_proportions, softmax
from kinetrace.models.binning import to_bins
from kinetrace.models.blocks import Blocks, partition_ranges
from kinetrace.models.value_counts import MAX_BINS
from kinetrace.operators.matrices import Matrix

_BINS = 32
_MERGED_BINS = MAX_BINS // _BINS
_MIN_ERROR = 1e-10


class Split(NamedTuple):
    """A split that sends rows left if their bin for feature index ``slot`` is at most ``threshold``."""

    slot: int
    threshold: int
    gain: float
    left: np.ndarray
    right: np.ndarray


@dataclass(frozen=True)
class BoostedStumpsModel(Model):
    """A boosted ensemble in which each row of ``stumps`` is (feature, threshold bin, left class, right class)."""

    cuts: np.ndarray
    stumps: np.ndarray
    votes: np.ndarray

    def probabilities(self, features: Matrix) -> np.ndarray:
        scores = np.zeros((len(features), len(self.labels)))
        for predictions, stump_weight in zip(
            _predict_stumps(to_bins(features, self.cuts), self.stumps), self.votes
        ):
            scores[np.arange(len(features)), predictions] += stump_weight
        return softmax(scores / (len(self.labels) - 1))

    def importances(self) -> np.ndarray:
        return to_proportions(
            np.bincount(self.stumps[:, 0], self.votes, len(self.cuts))
        )


def fit_boosted_stumps(train: TrainRows, stump_count: int = 50) -> Model:
    """Fit up to ``stump_count`` stumps, stopping early if one is perfect or no better than chance."""
    cuts = train.binned().cuts[:, _MERGED_BINS - 1 :: _MERGED_BINS]
    class_count = len(train.labels)
    ranges = partition_ranges(train.feature_count, 8 * _BINS * class_count)
    stumps = np.empty((0, 4), dtype=np.int64)
    stump_weights = np.empty(0)
    log_total = 0.0

    def find_split(features: slice, histogram: np.ndarray) -> Split | None:
        split = best_gini_split(histogram)
        return split and split._replace(slot=features.start + split.slot)

    with Blocks(
        train, lambda bins, classes: (bins // _MERGED_BINS, classes), binned=True
    ) as blocks:
        while len(stumps) < stump_count:
            splits = blocks.decide(
                _weighted_histograms(
                    stumps, stump_weights, log_total, class_count, ranges
                ),
                find_split,
                ranges,
            )
            split = min(
                filter(None, splits),
                key=lambda s: (-s.gain, s.left.sum()),
                default=None,
            )
            if split is None:
                break
            total = split.left.sum() + split.right.sum()
            error = 1 - (split.left.max() + split.right.max()) / total
            if error >= 1 - 1 / class_count - _MIN_ERROR:
                break
            stump = (
                split.slot,
                split.threshold,
                split.left.argmax(),
                split.right.argmax(),
            )
            stump_weight = np.log((1 - error) / max(error, _MIN_ERROR)) + np.log(
                class_count - 1
            )
            stumps, stump_weights = np.vstack([stumps, stump]), np.append(
                stump_weights, stump_weight
            )
            log_total += np.log(total)
            if error < _MIN_ERROR:
                break
    return BoostedStumpsModel(train.labels, cuts, stumps, stump_weights)


def best_gini_split(histogram: np.ndarray) -> Split | None:
    """Return the split with the largest decrease in weighted Gini impurity, or None if all features are constant.

    ``histogram`` holds weights indexed by feature, bin and class. Ties are broken by lowest left weight,
    then by lowest feature index. The threshold lies midway between the nearest non-empty bins.
    """
    left = histogram.cumsum(axis=1)
    right = left[:, -1:] - left
    left_weight = left.sum(axis=2)
    right_weight = right.sum(axis=2)
    is_valid = (left_weight > 0) & (right_weight > 0)
    if not is_valid.any():
        return None
    purity = np.full(is_valid.shape, -np.inf)
    purity[is_valid] = (
        np.square(left[is_valid]).sum(axis=1) / left_weight[is_valid]
        + np.square(right[is_valid]).sum(axis=1) / right_weight[is_valid]
    )
    slot, first_bin = np.unravel_index(
        np.where(purity == purity.max(), left_weight, np.inf).argmin(), purity.shape
    )
    last_bin = np.flatnonzero(left_weight[slot] == left_weight[slot, first_bin])[-1]
    class_totals = left[0, -1]
    gain = max(purity.max() - np.square(class_totals).sum() / class_totals.sum(), 0.0)
    return Split(
        int(slot),
        int(first_bin + last_bin) // 2,
        gain,
        left[slot, first_bin],
        right[slot, first_bin],
    )


def _predict_stumps(bins: np.ndarray, stumps: np.ndarray) -> np.ndarray:
    """Return each stump's predicted class for each vector."""
    feature, threshold, left, right = stumps.T
    return np.where(bins[feature] <= threshold[:, None], left[:, None], right[:, None])


def _weighted_histograms(
    stumps: np.ndarray,
    stump_weights: np.ndarray,
    log_total: float,
    class_count: int,
    ranges: list[slice],
):
    """Return a function that yields a block's weighted histogram for each feature range.

    Row weights are normalised by the previous round's total to avoid overflow.
    """

    def build_histograms(bins: np.ndarray, classes: np.ndarray) -> Iterator[np.ndarray]:
        row_weights = np.exp(
            stump_weights @ (_predict_stumps(bins, stumps) != classes) - log_total
        )
        for batch in (bins[part] for part in ranges):
            cells = (
                np.arange(len(batch))[:, None] * _BINS + batch
            ) * class_count + classes
            sums = np.bincount(
                cells.ravel(),
                np.tile(row_weights, len(batch)),
                len(batch) * _BINS * class_count,
            )
            yield sums.reshape(len(batch), _BINS, class_count)

    return build_histograms
