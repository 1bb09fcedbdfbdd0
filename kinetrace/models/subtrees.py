"""Local subtree training for nodes whose rows fit in one task, plus the parameters and helpers all tree code shares."""

import math
from collections.abc import Callable
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from kinetrace.models.base import SEED
from kinetrace.models.binning import Block, Values, gather_feature_values
from kinetrace.models.value_counts import MAX_BINS, midpoints
from kinetrace.operators.matrices import (
    concat_ranges,
    row_ranges,
    rows_per_batch,
    run_starts,
)

Search = Callable[[np.ndarray, np.ndarray, bool], np.ndarray]

LEAF = -1

# Splits whose mean Gini impurities are this close are tied. Ties go to the first feature tried, then lowest threshold.
TIE_TOLERANCE = 1e-12

# Class probabilities are rounded to multiples of this, so their sums are exact regardless of tree order.
_SHARE_UNIT = 2.0**-40
# A node id, a rank and a position each fit in this many bits, so all three can be packed into one sort key.
_BITS = 21
# Histograms are cheaper than sorting once a node has this base number of vectors plus this many per class.
_COUNTED_VECTORS, _COUNTED_PER_CLASS = 600, 40
# Small nodes are sorted together in batches of about this many values, which fit in the CPU cache.
_VALUES_AT_ONCE = 1 << 18
_MIN_VECTORS_AT_ONCE = 1 << 14
# Feature sets larger than this tend to be sparse counts, most of which are 0 throughout a node.
_MANY_FEATURES = 256
# Poisson(1) CDF, which models how many times a row appears in a large bootstrap sample.
_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)])


class TreeParams(NamedTuple):
    """Hyperparameters for growing trees.

    Attributes:
        tried: The number of features sampled per node.
        resolutions: The search modes to try in order until one finds a split: binned (False), which uses the bin
            thresholds, or exact (True), which considers a threshold between any two of the node's values.
        depth: The maximum tree depth.
        bootstrap: Whether each tree is trained on its own bootstrap sample.
    """

    tried: int
    resolutions: tuple[bool, ...]
    depth: int
    bootstrap: bool = False

    def weights(self, ids: np.ndarray, tree: int) -> np.ndarray:
        """Return each row's sample count for a tree. Hashing keeps this deterministic across passes and retries."""
        if not self.bootstrap:
            return np.ones(len(ids), np.int64)
        offset = np.uint64((SEED + int(tree)) * 0x9E3779B97F4A7C15 % 2**64)
        return np.searchsorted(
            _POISSON_CDF, _splitmix64(ids.astype(np.uint64) + offset) / 2.0**64
        )

    def best_splits(
        self, search: Search, nodes: np.ndarray, keys: np.ndarray, feature_count: int
    ) -> np.ndarray:
        """Find each node's best split among its sampled features, falling back to all features, then a finer search.

        ``search`` takes nodes, a row of features for each and a resolution. It returns a row per node that
        starts with the chosen feature, or with ``LEAF`` if it cannot split the node.
        """
        splits, unsplit = None, np.arange(len(nodes))
        for is_exact in self.resolutions:
            for count in sorted({self.tried, feature_count}):
                attempt = search(
                    nodes[unsplit],
                    self.draw(keys[unsplit], count, feature_count),
                    is_exact,
                )
                splits = attempt if splits is None else splits
                splits[unsplit] = attempt
                unsplit = unsplit[attempt[:, 0] == LEAF]
                if not len(unsplit):
                    return splits
        return splits

    def draw(self, keys: np.ndarray, count: int, feature_count: int) -> np.ndarray:
        """Sample ``count`` of the ``feature_count`` features for each node key, in evaluation order."""
        if self.tried == feature_count:
            return np.tile(np.arange(feature_count), (len(keys), 1))
        sampled = []
        factors = _splitmix64(np.arange(1, feature_count + 1, dtype=np.uint64))
        for part in row_ranges(len(keys), rows_per_batch(feature_count)):
            hashes = keys[part, None] * factors
            lowest = hashes.argpartition(count - 1)[:, :count]
            sampled.append(
                np.take_along_axis(
                    lowest, np.take_along_axis(hashes, lowest, 1).argsort(), 1
                )
            )
        return np.vstack(sampled)


class TreeArrays(NamedTuple):
    """Tree nodes as parallel arrays. Values above ``threshold`` go to node ``left + 1``, all others to ``left``."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray

    def descend(
        self, values: Values, vectors: np.ndarray, start: int | np.ndarray = 0
    ) -> np.ndarray:
        """Traverse the tree from ``start`` and return the leaf for each column of ``values`` indexed by ``vectors``."""
        nodes = np.full(len(vectors), start, dtype=np.int32)
        active = np.flatnonzero(self.feature[nodes] != LEAF)
        current, vectors = nodes[active].astype(np.intp), vectors[active]
        feature = self.feature.take(current)
        while len(active):
            goes_right = gather_feature_values(
                values, feature, vectors
            ) > self.threshold.take(current)
            current = np.add(self.left.take(current), goes_right, dtype=np.intp)
            feature = self.feature.take(current)
            if feature.min() == LEAF:
                nodes[active], non_leaf = current, np.flatnonzero(feature != LEAF)
                active, vectors, current, feature = (
                    arr.take(non_leaf) for arr in (active, vectors, current, feature)
                )
        return nodes


class Subtree(NamedTuple):
    """The ``TreeArrays`` fields plus the ``weight`` of each ``class_no`` in each ``leaf``, sorted by leaf."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    leaf: np.ndarray
    class_no: np.ndarray
    weight: np.ndarray

    @classmethod
    def side_by_side(cls, table: pa.Table) -> tuple["Subtree", np.ndarray]:
        """Concatenate a table's subtrees into one set of arrays, and return it with each subtree's root offset."""
        columns = [table[name].combine_chunks() for name in cls._fields]
        combined = cls(*(column.flatten().to_numpy() for column in columns))
        node_counts, entry_counts = (
            column.value_lengths().to_numpy() for column in (columns[0], columns[-1])
        )
        offsets = (node_counts.cumsum() - node_counts).astype(np.int32)
        shifted = combined._replace(
            left=combined.left + offsets.repeat(node_counts),
            leaf=combined.leaf + offsets.repeat(entry_counts),
        )
        return shifted, offsets

    def voter(
        self,
    ) -> Callable[[np.ndarray, np.ndarray, int | np.ndarray], tuple[np.ndarray, ...]]:
        """Return a function like ``TreeArrays.descend`` that gives (vector, class, probability) per class in a leaf."""
        sizes = np.bincount(self.leaf, minlength=len(self.left)).astype(np.int32)
        offsets = sizes.cumsum(dtype=np.int32) - sizes
        totals = np.bincount(self.leaf, self.weight)
        probabilities = (
            np.rint(self.weight / totals[self.leaf] / _SHARE_UNIT) * _SHARE_UNIT
        )

        def predict(
            values: np.ndarray, vectors: np.ndarray, start: int | np.ndarray
        ) -> tuple[np.ndarray, ...]:
            leaves = TreeArrays(*self[:3]).descend(values, vectors, start)
            entries = concat_ranges(offsets[leaves], sizes[leaves])
            return (
                vectors.repeat(sizes[leaves]),
                self.class_no[entries],
                probabilities[entries],
            )

        return predict


def root_keys(trees: np.ndarray) -> np.ndarray:
    """Return each tree's root key. A node's key seeds its feature sampling and depends only on its tree and path."""
    return _splitmix64(trees.astype(np.uint64) + np.uint64(SEED << 32))


def child_keys(keys: np.ndarray) -> np.ndarray:
    """Return the left and right child keys of each node, interleaved."""
    return _splitmix64(keys[:, None] + np.array([1, 2], np.uint64)).ravel()


def is_worth_counting(vector_count: int, class_count: int) -> bool:
    """Return whether a node is faster to split with per-class histograms than by sorting its vectors."""
    return vector_count >= _COUNTED_VECTORS + _COUNTED_PER_CLASS * class_count


def grow_subtree(
    block: Block,
    cuts: np.ndarray,
    vectors: np.ndarray,
    params: TreeParams,
    key: np.uint64,
) -> tuple[Subtree, np.ndarray]:
    """Split ``vectors`` of ``block``, which may repeat, until leaves are pure, unsplittable or at the maximum depth.

    Returns the subtree and the weighted Gini decrease due to each feature.
    """
    builder = _SubtreeBuilder(block, cuts, params, 2 * len(vectors))
    small_nodes = []
    buffered = 0
    order = block.classes[vectors].astype(np.uint16).argsort(kind="stable")
    pending = [_PendingNode(0, 0, np.uint64(key), vectors[order])]
    while pending:
        node = pending.pop()
        if children := builder.split_by_counting(node):
            pending += children
            continue
        if small_nodes and buffered + len(node.vectors) > max(
            _VALUES_AT_ONCE // params.tried, _MIN_VECTORS_AT_ONCE
        ):
            builder.finish_by_sorting(small_nodes)
            small_nodes, buffered = [], 0
        small_nodes.append(node)
        buffered += len(node.vectors)
    builder.finish_by_sorting(small_nodes)
    return builder.subtree(), builder.gains


class _PendingNode(NamedTuple):
    """A node that has not been split yet. Its ``vectors`` are sorted by class."""

    node: int
    depth: int
    key: np.uint64
    vectors: np.ndarray


class _SubtreeBuilder:
    """Builds a subtree, splitting large nodes individually and small nodes one level at a time."""

    def __init__(
        self, block: Block, cuts: np.ndarray, params: TreeParams, max_nodes: int
    ) -> None:
        self._block = block
        self._cuts = cuts
        self._growth = params
        feature, left = np.full((2, max_nodes), LEAF, np.int32)
        self._branches = TreeArrays(feature, np.zeros(max_nodes), left)
        self._node_count = 1
        self._leaves: list[np.ndarray] = []
        self.gains = np.zeros(len(cuts))

    def split_by_counting(self, parent: _PendingNode) -> list[_PendingNode]:
        """Try to split a large node using histograms of its sampled features, and return its children, if any."""
        block = self._block
        params = self._growth
        vectors = parent.vectors
        if (
            params.resolutions[0]
            or parent.depth >= params.depth
            or not is_worth_counting(len(vectors), 2)
        ):
            return []
        sizes = np.diff(run_starts(block.classes.take(vectors)), append=len(vectors))
        if len(sizes) == 1 or not is_worth_counting(len(vectors), len(sizes)):
            return []
        keys = np.array([parent.key])
        split = _best_histogram_split(
            block.bins,
            vectors,
            sizes,
            params.draw(keys, params.tried, len(self._cuts))[0],
        )
        if split is None:
            return []
        feature, last_bin, gain = split
        [left] = self._split(
            np.array([parent.node]), [feature], self._cuts[feature, last_bin], [gain]
        )
        goes_right = block.bins[feature].take(vectors) > last_bin
        children = zip((left, left + 1), child_keys(keys), (~goes_right, goes_right))
        return [
            _PendingNode(node, parent.depth + 1, key, vectors.compress(mask))
            for node, key, mask in children
        ]

    def finish_by_sorting(self, pending: list[_PendingNode]) -> None:
        """Grow the full subtrees below the ``pending`` nodes using sort-based split search."""
        classes, params, (*metadata, node_vectors) = (
            self._block.classes,
            self._growth,
            zip(*pending),
        )
        nodes, depths, keys = map(np.array, metadata)
        sizes = np.array([len(arr) for arr in node_vectors])
        vectors = np.concatenate(node_vectors)
        while len(nodes):
            ends = sizes.cumsum()
            min_class, max_class = classes[
                vectors.take([ends - sizes, ends - 1], mode="clip")
            ]
            can_split = (sizes > 1) & (min_class != max_class) & (depths < params.depth)
            vectors, nodes, sizes, depths, keys = self._go_on(
                can_split, vectors, nodes, sizes, depths, keys
            )
            if not len(nodes):
                return
            search = partial(self._search, vectors, sizes)
            splits = params.best_splits(
                search, np.arange(len(nodes)), keys, len(self._cuts)
            )
            has_split = splits[:, 0] != LEAF
            vectors, nodes, sizes, depths, keys, splits = self._go_on(
                has_split, vectors, nodes, sizes, depths, keys, splits
            )
            features = splits[:, 0].astype(np.intp)
            left = self._split(nodes, features, splits[:, 1], splits[:, 2])

            goes_right = gather_feature_values(
                self._block.values, features.repeat(sizes), vectors
            ) > splits[:, 1].repeat(sizes)
            right_sizes = np.add.reduceat(
                goes_right, sizes.cumsum() - sizes, dtype=np.intp
            )
            vectors = np.concatenate(
                [vectors.compress(~goes_right), vectors.compress(goes_right)]
            )
            nodes = np.concatenate([left, left + 1])
            sizes = np.concatenate([sizes - right_sizes, right_sizes])
            depths = np.tile(depths + 1, 2)
            keys = child_keys(keys).reshape(-1, 2).T.ravel()

    def subtree(self) -> Subtree:
        """Return the finished subtree."""
        leaf_class_keys, weight = np.unique(
            np.concatenate(self._leaves), return_counts=True
        )
        tree_arrays = (arr[: self._node_count].copy() for arr in self._branches)
        return Subtree(
            *tree_arrays,
            *(arr.astype(np.int32) for arr in np.divmod(leaf_class_keys, 1 << _BITS)),
            weight,
        )

    def _split(
        self,
        nodes: np.ndarray,
        features: np.ndarray,
        thresholds: np.ndarray,
        gains: np.ndarray,
    ) -> np.ndarray:
        """Record the splits of ``nodes``, allocate their children and return the left child ids."""
        feature, threshold, left = self._branches
        feature[nodes], threshold[nodes] = features, thresholds
        left[np.sort(nodes)] = self._node_count + 2 * np.arange(len(nodes))
        self._node_count += 2 * len(nodes)
        np.add.at(self.gains, features, gains)
        return left[nodes]

    def _go_on(
        self,
        is_active: np.ndarray,
        vectors: np.ndarray,
        nodes: np.ndarray,
        sizes: np.ndarray,
        *metadata: np.ndarray,
    ) -> tuple[np.ndarray, ...]:
        """Record inactive nodes as leaves, and return the remaining arguments filtered to the active nodes."""
        if is_active.all():
            return vectors, nodes, sizes, *metadata
        mask = is_active.repeat(sizes)
        leaf_keys = nodes[~is_active].astype(np.int64) << _BITS
        self._leaves.append(
            leaf_keys.repeat(sizes[~is_active])
            | self._block.classes.take(vectors.compress(~mask))
        )
        return vectors.compress(mask), *(
            arr[is_active] for arr in (nodes, sizes, *metadata)
        )

    def _search(
        self,
        vectors: np.ndarray,
        sizes: np.ndarray,
        nodes: np.ndarray,
        features: np.ndarray,
        is_exact: bool,
    ) -> np.ndarray:
        block = self._block
        if len(nodes) < len(sizes):
            vectors = vectors[
                concat_ranges((sizes.cumsum() - sizes)[nodes], sizes[nodes])
            ]
            sizes = sizes[nodes]
        node_idx = np.arange(len(sizes)).repeat(sizes)
        starts = sizes.cumsum() - sizes
        if is_exact and not all(self._growth.resolutions):
            # Only vectors with identical bins reach this point. Those without features are equal, so two are enough.
            is_needed = block.knows(vectors)
            is_needed[[starts, starts + 1]] = True
            block = block.take(vectors[is_needed])
            vectors = np.arange(is_needed.sum())
            node_idx = node_idx[is_needed]
        if not is_exact and features.shape[1] > _MANY_FEATURES:
            features = _varying_features_first(
                features, np.bitwise_or.reduceat(block.raised[vectors], starts)
            )
        codes = block.ranks if is_exact else block.bins
        feature, below, above, gain = _best_splits(
            codes, vectors, block.classes, node_idx, features
        )
        if not is_exact:
            return np.column_stack(
                [feature, self._cuts[feature, (below + above - 1) // 2], gain]
            )
        values = block.values[feature[node_idx], vectors]
        split_codes = codes[feature[node_idx], vectors]
        edges = np.zeros((2, len(nodes)))
        for edge, code in zip(edges, (below, above)):
            edge[node_idx[split_codes == code[node_idx]]] = values[
                split_codes == code[node_idx]
            ]
        return np.column_stack([feature, midpoints(*edges), gain])


def _varying_features_first(features: np.ndarray, bitmask: np.ndarray) -> np.ndarray:
    """Return each node's ``features`` set in ``bitmask``, in order, padded to equal length with constant features."""
    may_vary = np.take_along_axis(
        np.unpackbits(bitmask, axis=1).view(bool), features, 1
    )
    order = (~may_vary).argsort(kind="stable")[
        :, : max(np.count_nonzero(may_vary, axis=1).max(), 1)
    ]
    return np.take_along_axis(features, order, 1)


def _best_histogram_split(
    bins: np.ndarray, vectors: np.ndarray, class_sizes: np.ndarray, features: np.ndarray
) -> tuple[int, int, float] | None:
    """Return one node's best (feature, last left bin, Gini decrease), matching ``_best_splits``, or None."""
    size = len(vectors)
    class_count = len(class_sizes)
    totals = class_sizes.astype(float)
    offsets = (np.arange(class_count) * MAX_BINS).repeat(class_sizes)
    cells = np.empty(size, np.intp)
    left_sizes, products, left_squares = np.empty((3, len(features), MAX_BINS))
    for slots in row_ranges(len(features), rows_per_batch(64 * class_count * MAX_BINS)):
        counts = [
            np.bincount(
                np.add(offsets, bins[feature].take(vectors), out=cells),
                minlength=class_count * MAX_BINS,
            )
            for feature in features[slots]
        ]
        left = (
            np.reshape(counts, (len(counts), class_count, MAX_BINS))
            .cumsum(axis=2)
            .astype(float)
        )
        left_sizes[slots], products[slots] = np.ones(class_count) @ left, totals @ left
        left_squares[slots] = np.einsum("fcb,fcb->fb", left, left)
    right_squares = totals @ totals - 2 * products + left_squares
    is_valid = (left_sizes > 0) & (left_sizes < size)
    purity = (
        left_squares / np.maximum(left_sizes, 1)
        + right_squares / np.maximum(size - left_sizes, 1)
    ) * is_valid
    if (min_purity := purity.max() - TIE_TOLERANCE * size) <= 0:
        return None
    slot, below = divmod((purity >= min_purity).argmax(), MAX_BINS)
    above = left_sizes[slot].searchsorted(left_sizes[slot, below], "right")
    return (
        features[slot],
        int(below + above - 1) // 2,
        max(purity[slot, below] - totals @ totals / size, 0),
    )


def _best_splits(
    codes: np.ndarray,
    vectors: np.ndarray,
    classes: np.ndarray,
    nodes: np.ndarray,
    features: np.ndarray,
) -> tuple[np.ndarray, ...]:
    """Return the best feature, the codes on either side of the threshold and the Gini decrease per node of a level.

    ``vectors`` must be sorted by node, then class. A child's purity is its sum of squared class counts
    divided by its size. Moving the r-th vector of a class to the left child increases that sum by 2r - 1,
    so two sorts and a cumulative sum replace per-class histograms.
    """
    positions = np.arange(len(vectors))
    labels = classes[vectors]
    run_offsets = np.flatnonzero(
        np.append(True, (nodes[1:] != nodes[:-1]) | (labels[1:] != labels[:-1]))
    )
    run_sizes = np.diff(run_offsets, append=len(vectors))
    sizes = np.bincount(nodes)
    starts = sizes.cumsum() - sizes
    squares = np.bincount(nodes[run_offsets], run_sizes**2)
    left_sizes = positions - starts.repeat(sizes) + 1.0
    right_sizes = np.maximum(sizes.repeat(sizes) - left_sizes, 1)
    # Store the left and right deltas as real and imaginary parts so that one cumulative sum computes both.
    deltas = np.empty(len(vectors), complex)
    resets = 1j * squares - np.append(0, squares[:-1])
    deltas.real = 2 * (positions - run_offsets.repeat(run_sizes)) + 1
    deltas.imag = deltas.real - (2 * run_sizes).repeat(run_sizes)

    # Use only as many position bits as each node's size requires, so that binned values fit in 32-bit sort keys.
    key_type, code_bits = (np.int32, 8) if codes.itemsize == 1 else (np.int64, _BITS)
    position_bits = np.frexp(sizes - 1)[1].astype(key_type)
    spans = 1 << position_bits + code_bits
    run_keys = (np.arange(len(run_sizes), dtype=key_type) << code_bits).repeat(
        run_sizes
    )
    bases, offsets, shifts = (
        arr.astype(key_type).repeat(sizes)
        for arr in (spans.cumsum() - spans, starts, position_bits)
    )
    position_keys = bases + positions.astype(key_type) - offsets
    masks = (1 << shifts) - 1

    def compute_purities(feature_batch: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        keys = run_keys | codes.ravel().take(
            (feature_batch * codes.shape[1]).repeat(sizes, axis=1) + vectors
        )
        keys.sort()
        keys = (keys - run_keys << shifts) + position_keys
        keys.sort()
        keys -= bases
        sums = deltas.take((keys & masks) + offsets)
        values = keys >> shifts
        sums[:, starts] += resets
        sums.cumsum(axis=1, out=sums)
        purity = sums.real / left_sizes
        purity += sums.imag / right_sizes
        purity[:, :-1] *= values[:, :-1] != values[:, 1:]
        purity[:, starts + sizes - 1] = 0
        return purity, values

    batch_maxima = []
    for slots in row_ranges(features.shape[1], rows_per_batch(16 * len(vectors))):
        purity, values = compute_purities(features.T[slots])
        batch_maxima.append(np.maximum.reduceat(purity, starts, axis=1))
    best_purity = np.vstack(batch_maxima)
    min_purity = best_purity.max(axis=0) - TIE_TOLERANCE * sizes
    slot = (best_purity >= min_purity).argmax(axis=0)
    best_features = features[np.arange(len(features)), slot]
    if len(batch_maxima) > 1:
        (purity, values), slot = compute_purities(best_features[None]), 0 * slot
    flat_idx = (slot * len(vectors)).repeat(sizes) + positions
    purity, values = purity.take(flat_idx), values.take(flat_idx)
    candidates = np.flatnonzero(purity >= min_purity.repeat(sizes))
    position = candidates[candidates.searchsorted(starts)]
    gain = np.maximum(purity[position] - squares / sizes, 0)
    return (
        np.where(min_purity > 0, best_features, LEAF),
        values[position],
        values[position + 1],
        gain,
    )


def _splitmix64(state: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with SplitMix64. The hash is bijective, so there are no collisions."""
    state = (state ^ state >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    state = (state ^ state >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return state ^ state >> np.uint64(31)
