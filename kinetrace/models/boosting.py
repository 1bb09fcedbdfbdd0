"""Multiclass gradient-boosted trees with softmax log loss.

MLlib's GBT classifier is binary and runs one job per tree level, so 60 labels would need 36,000
jobs. Here a single pass aggregates gradients for the trees of all labels. Consecutive stages are also
pipelined: each pass grows the trees of the last few stages by one level, and the stage that reaches full
depth gets its leaf values from that pass's gradients. As a result, 100 stages of depth 6 take 105 passes.

Each row is routed to one node per tree and updates that node's histograms, so the cost per row scales with
tree depth rather than leaf count. Each task aggregates the histograms of all its rows. With many labels,
executors then merge the histograms and select splits per label range, and only the splits are
collected to the driver. Row scores are checkpointed periodically as stages accumulate.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np

from kinetrace.models.base import SEED, Model, TrainRows, to_proportions, softmax
from kinetrace.models.binning import to_bins
from kinetrace.models.blocks import Blocks, partition_ranges
from kinetrace.models.value_counts import MAX_BINS
from kinetrace.operators.matrices import Matrix, row_ranges
from kinetrace.session import check_broadcast_size

# Each pass evaluates every 64th threshold of the sampled features, starting at a random offset.
_THRESHOLD_STEP = 64
_CELLS = MAX_BINS // _THRESHOLD_STEP + 1
_MIN_FEATURES = 10
_LEAF_PENALTY = 1.0
_MIN_LEAF_CURVATURE = 1.0
_STAGES_PER_UPDATE = 5
_STAGES_PER_CHECKPOINT = 20
# Approximate number of scores per block and per aggregation batch. Batches are sized to fit in the CPU cache.
_BLOCK_SCORES, _SCORES_AT_ONCE = 1 << 20, 1 << 15
_MIN_BLOCK_ROWS = 1024
# Approximate number of scores per prediction batch, sized to amortise deduplicating each stage's splits per batch.
_PREDICTION_BATCH_SIZE = 1 << 17


class Stage(NamedTuple):
    """One boosting stage: a full binary tree per class, with leaf values. Node ``n`` has children ``2n``, ``2n + 1``.

    An unsplit node has the maximum threshold, so it routes all rows to its left child.
    """

    features: np.ndarray
    thresholds: np.ndarray
    values: np.ndarray

    def descend(self, bins: np.ndarray, levels: int) -> np.ndarray:
        """Return the node reached at depth ``levels`` for each class and row, indexed across all trees."""
        # The trees have few distinct split conditions, so evaluate each once and bit-pack the results.
        codes = (
            self.features[:, : 1 << levels].astype(np.int64) * MAX_BINS
            + self.thresholds[:, : 1 << levels]
        )
        splits, split_ids = np.unique(codes, return_inverse=True)
        split_bits = np.packbits(
            bins[splits // MAX_BINS] > (splits % MAX_BINS).astype(np.uint8)[:, None],
            axis=1,
        )
        paths = np.zeros(
            (len(codes), bins.shape[1]), np.min_scalar_type((1 << levels) - 1)
        )
        decisions = []
        for level in range(levels):
            candidate_bits = split_bits[split_ids[:, 1 << level : 2 << level].T]
            for decision in decisions:
                left, right = candidate_bits.reshape(
                    2, len(candidate_bits) // 2, *decision.shape
                )
                candidate_bits = left ^ (left ^ right) & decision
            decisions.append(candidate_bits[0])
            paths += paths + np.unpackbits(decisions[-1], axis=1, count=bins.shape[1])
        return (np.arange(len(codes)) << levels)[:, None] + paths

    def scores(self, bins: np.ndarray) -> np.ndarray:
        """Return this stage's score contribution for each class and row."""
        # Skip the levels below the deepest split, which always route left.
        levels = int(
            np.flatnonzero((self.thresholds < MAX_BINS - 1).any(axis=0)).max(initial=0)
        ).bit_length()
        return self.values[:, :: self.values.shape[1] >> levels].take(
            self.descend(bins, levels)
        )


class Level(NamedTuple):
    """A new tree level for a range of labels: its splits, leaf values and gain per sampled feature."""

    features: np.ndarray
    thresholds: np.ndarray
    values: np.ndarray
    gains: np.ndarray

    def put_into(self, stage: Stage, labels: slice) -> None:
        """Write this level into ``stage`` as the deepest level of the trees for ``labels``."""
        nodes = slice(self.features.shape[1], self.values.shape[1])
        stage.features[labels, nodes], stage.thresholds[labels, nodes] = (
            self.features,
            self.thresholds,
        )
        stage.values[labels] = self.values.repeat(
            stage.values.shape[1] // self.values.shape[1], axis=1
        )


@dataclass(frozen=True)
class GradientBoostingModel(Model):
    """A fitted ensemble, holding the stacked fields of every ``Stage`` and the loss reduction per feature."""

    cuts: np.ndarray
    gains: np.ndarray
    features: np.ndarray
    thresholds: np.ndarray
    values: np.ndarray

    def probabilities(self, features: Matrix) -> np.ndarray:
        stages = list(map(Stage, self.features, self.thresholds, self.values))
        scores = np.zeros((len(self.labels), len(features)))
        for batch in row_ranges(
            len(features), max(_PREDICTION_BATCH_SIZE // len(self.labels), 512)
        ):
            scores[:, batch] = _add_stage_scores(
                scores[:, batch], stages, to_bins(features[batch], self.cuts)
            )
        return softmax(scores.T)

    def importances(self) -> np.ndarray:
        return to_proportions(self.gains)


def fit_gradient_boosting(
    train: TrainRows, stages: int = 100, depth: int = 6, learning_rate: float = 0.3
) -> Model:
    """Fit ``stages`` boosted trees per label, each at most ``depth`` levels deep."""
    class_count = len(train.labels)
    shape = (stages, class_count, 1 << depth)
    check_broadcast_size(
        train.rows.sparkSession, 9 * math.prod(shape), "The boosted trees"
    )
    stacked = (
        np.zeros(shape, np.int32),
        np.full(shape, MAX_BINS - 1, np.uint8),
        np.zeros(shape, np.float32),
    )
    trees = list(map(Stage, *stacked))
    rng = np.random.default_rng(SEED)
    (gains, gain_shares, sample_counts), applied = np.zeros((3, train.feature_count)), 0

    def init_block(bins: np.ndarray, classes: np.ndarray):
        return bins, classes, np.zeros((class_count, len(classes)), np.float32)

    block_rows = max(_BLOCK_SCORES // class_count, _MIN_BLOCK_ROWS)
    with Blocks(train, init_block, binned=True, block_rows=block_rows) as blocks:
        for pass_no in range(stages + depth - 1):
            finished = max(pass_no - depth + 1, 0)
            if finished - applied == _STAGES_PER_UPDATE:
                blocks.update(
                    _make_score_updater(trees[applied:finished]),
                    finished % _STAGES_PER_CHECKPOINT == 0,
                )
                applied = finished
            active_stages = [
                (trees[i], pass_no - i)
                for i in range(finished, min(pass_no + 1, stages))
            ]
            drawn = _sample_features(rng, gain_shares, sample_counts)
            shifts = rng.integers(_THRESHOLD_STEP, size=len(drawn))
            ranges = partition_ranges(class_count, 8 * len(drawn) * _CELLS << depth)
            histogram_fn = _make_gradient_histogram_fn(
                active_stages, trees[applied:finished], drawn, shifts, ranges
            )
            split_fn = partial(
                _choose_levels,
                [level for _, level in active_stages],
                drawn,
                shifts,
                learning_rate,
            )
            for (stage, _), levels in zip(
                active_stages, zip(*blocks.decide(histogram_fn, split_fn, ranges))
            ):
                for labels, level in zip(ranges, levels):
                    level.put_into(stage, labels)
                level_gains = sum(level.gains for level in levels)
                gains[drawn] += level_gains
                gain_shares[drawn] += to_proportions(level_gains)
                sample_counts[drawn] += 1
    return GradientBoostingModel(train.labels, train.binned().cuts, gains, *stacked)


def _sample_features(
    rng: np.random.Generator, gain_shares: np.ndarray, sample_counts: np.ndarray
) -> np.ndarray:
    """Sample features for one pass: those never sampled first, then the rest weighted by mean gain share."""
    sort_keys = (
        rng.exponential(size=len(sample_counts)) * sample_counts / (gain_shares + 1e-3)
    )
    return sort_keys.argsort(kind="stable")[
        : max(math.isqrt(len(sample_counts)), _MIN_FEATURES)
    ]


def _add_stage_scores(
    scores: np.ndarray, stages: list[Stage], bins: np.ndarray
) -> np.ndarray:
    return sum((stage.scores(bins) for stage in stages), scores)


def _make_score_updater(stages: list[Stage]):
    return lambda bins, classes, scores: (
        bins,
        classes,
        _add_stage_scores(scores, stages, bins),
    )


def _make_gradient_histogram_fn(
    active: list[tuple[Stage, int]],
    unapplied: list[Stage],
    drawn: np.ndarray,
    shifts: np.ndarray,
    ranges: list[slice],
):
    """Return a function that yields a block's gradient and Hessian histograms for each label range.

    Histograms are indexed by sampled feature, deepest-level node and cell (a group of adjacent bins).
    """

    def compute_histograms(
        bins: np.ndarray, classes: np.ndarray, scores: np.ndarray
    ) -> Iterator[np.ndarray]:
        probabilities = softmax(
            _add_stage_scores(scores, unapplied, bins), axis=0
        ).astype(float)
        # Pack the gradient (real) and Hessian (imaginary) into a complex number to sum both in one step.
        grad_hess = probabilities.astype(complex)
        grad_hess.real[classes, np.arange(len(classes))] -= 1
        grad_hess.imag = 2 * probabilities * (1 - probabilities)
        cells = (bins[drawn] + shifts[:, None]) // _THRESHOLD_STEP
        for labels in ranges:
            histograms = [
                _sum_by_cell(
                    grad_hess[labels],
                    Stage(*(a[labels] for a in stage)).descend(bins, level),
                    level,
                    cells,
                )
                for stage, level in active
            ]
            yield np.concatenate(histograms, axis=2)

    return compute_histograms


def _sum_by_cell(
    grad_hess: np.ndarray, nodes: np.ndarray, level: int, cells: np.ndarray
) -> np.ndarray:
    """Sum the gradients and Hessians in ``grad_hess`` by feature, node and cell.

    Several features share one joint histogram, as long as there are far fewer cell combinations than rows.
    """
    row_count = cells.shape[1]
    group_size = max(int(math.log(max(row_count >> level + 1, 1), _CELLS)), 1)
    sums = np.empty((2, len(cells), len(nodes) << level, _CELLS), np.float32)
    feature_groups = np.array_split(
        np.arange(len(cells)), math.ceil(len(cells) / group_size)
    )
    combinations = [
        np.ravel_multi_index(cells[group], [_CELLS] * len(group))
        for group in feature_groups
    ]
    indicators = {
        size: _build_cell_indicator_matrix(size)
        for size in set(map(len, feature_groups))
    }
    for trees in row_ranges(len(nodes), max(_SCORES_AT_ONCE // row_count, 1)):
        start = trees.start << level
        end = trees.stop << level
        local_nodes = nodes[trees] - start
        for group, combination in zip(feature_groups, combinations):
            joint = np.zeros((_CELLS ** len(group), end - start), complex)
            np.add.at(
                joint.ravel(),
                (local_nodes + combination * (end - start)).ravel(),
                grad_hess[trees].ravel(),
            )
            marginals = (indicators[len(group)] @ joint.view(float)).reshape(
                len(group), _CELLS, -1, 2
            )
            sums[:, group, start:end] = marginals.transpose(3, 0, 2, 1)
    return sums


def _build_cell_indicator_matrix(feature_count: int) -> np.ndarray:
    """Build a matrix with one row per (feature, cell), set to 1 for the cell combinations that include it."""
    cell_indices = np.indices([_CELLS] * feature_count).reshape(feature_count, 1, -1)
    return (
        (cell_indices == np.arange(_CELLS)[:, None])
        .reshape(feature_count * _CELLS, -1)
        .astype(float)
    )


def _choose_levels(
    depths: list[int],
    drawn: np.ndarray,
    shifts: np.ndarray,
    rate: float,
    labels: slice,
    sums: np.ndarray,
) -> list[Level]:
    """Compute the next level of each active stage for the trees of ``labels``."""
    count = labels.stop - labels.start
    ends = np.cumsum([count << depth for depth in depths])
    return [
        _grow_level(histograms, count, drawn, shifts, rate)
        for histograms in np.split(sums, ends[:-1], axis=2)
    ]


def _grow_level(
    histograms: np.ndarray,
    tree_count: int,
    drawn: np.ndarray,
    shifts: np.ndarray,
    rate: float,
) -> Level:
    """Apply each node's best split if it reduces the loss, and compute leaf values with a Newton step."""
    child_sums = np.zeros((2, histograms.shape[2], 2))
    child_sums[..., 0] = histograms[:, 0].sum(axis=2)
    eligible = np.flatnonzero(child_sums[1, :, 0] >= 2 * _MIN_LEAF_CURVATURE)
    left = (
        histograms[:, :, eligible]
        .cumsum(axis=3)
        .swapaxes(1, 2)
        .reshape(2, len(eligible), len(drawn) * _CELLS)
    )
    total = child_sums[:, eligible, :1]
    right = total - left

    def score_node(node_sums: np.ndarray) -> np.ndarray:
        return np.square(node_sums[0]) / (np.maximum(node_sums[1], 0) + _LEAF_PENALTY)

    is_valid = np.minimum(left[1], right[1]) >= _MIN_LEAF_CURVATURE
    gain = np.where(
        is_valid, score_node(left) + score_node(right) - score_node(total), 0
    )
    splits = np.flatnonzero(gain.max(axis=1) > 0)
    best = gain[splits].argmax(axis=1)
    feature_idx, cell = np.divmod(best, _CELLS)
    features = np.zeros(child_sums.shape[1], np.int32)
    thresholds = np.full(child_sums.shape[1], MAX_BINS - 1, np.uint8)
    features[eligible[splits]] = drawn[feature_idx]
    thresholds[eligible[splits]] = (
        np.minimum((cell + 1) * _THRESHOLD_STEP - shifts[feature_idx], MAX_BINS) - 1
    )

    child_sums[:, eligible[splits]] = np.stack(
        [left[:, splits, best], right[:, splits, best]], axis=2
    )
    values = -rate * child_sums[0] / (child_sums[1] + _LEAF_PENALTY)
    by_tree = (
        field.reshape(tree_count, -1) for field in (features, thresholds, values)
    )
    return Level(*by_tree, np.bincount(feature_idx, gain[splits, best], len(drawn)))
