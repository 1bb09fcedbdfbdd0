"""Sparse class histograms and split finding for many tree nodes at once.

Each histogram (identified by ``line``) covers one feature of one node and is divided into ascending *cells*.
An entry holds the weight of one class in one cell.
"""

import pickle
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from kinetrace.models.subtrees import TIE_TOLERANCE
from kinetrace.models.value_counts import MAX_BINS
from kinetrace.operators.matrices import run_starts

_CLASS_BITS, _CELL_BITS = 14, 22
_HISTOGRAM_SHIFT = _CLASS_BITS + _CELL_BITS

# A histogram's best split: the adjacent cells, their nearest values, and each side's weight and majority class.
BOUNDARY_DTYPE = np.dtype(
    [
        ("line", "i8"),
        ("purity", "f8"),
        ("gain", "f8"),
        ("cells", "i8", 2),
        ("values", "f8", 2),
    ]
    + [(name, "i8", 2) for name in ("weights", "leaders", "leads")]
)
# A cell with its min and max values, and an upper bound on the purity of any split inside it.
CANDIDATE_CELL_DTYPE = np.dtype(
    [("line", "i8"), ("cell", "i8"), ("low", "f8"), ("high", "f8"), ("bound", "f8")]
)


class Histograms(NamedTuple):
    """Histogram entries whose bit-packed ``codes`` sort by histogram ID, class and cell.

    ``extremes`` holds the min and max value of each entry, or has no columns if only bins were counted.
    """

    codes: np.ndarray
    weights: np.ndarray
    extremes: np.ndarray

    @classmethod
    def of(
        cls,
        hist_ids: np.ndarray,
        classes: np.ndarray,
        cells: np.ndarray,
        values: np.ndarray | None = None,
    ) -> "Histograms":
        """Build histograms by counting observations."""
        codes = (hist_ids << _CLASS_BITS | classes) << _CELL_BITS | cells
        if values is not None:
            return cls.merged(
                [cls(codes, np.ones_like(codes), np.column_stack([values, values]))]
            )
        codes, weights = np.unique(codes, return_counts=True)
        return cls(codes, weights, np.empty((len(codes), 0)))

    @classmethod
    def of_bins(
        cls, hist_ids: np.ndarray, classes: np.ndarray, bins: np.ndarray
    ) -> "Histograms":
        """Build histograms from ``bins``, whose rows match the ascending ``hist_ids`` and columns match ``classes``."""
        min_class = int(classes.min())
        stride = (int(classes.max()) - min_class + 1) * MAX_BINS
        if stride > 4 * len(classes):
            return cls.of(hist_ids[:, None], classes, bins)
        flat_indices = (
            np.arange(len(hist_ids))[:, None] * stride
            + (classes - min_class) * MAX_BINS
        )
        flat_indices += bins
        weights = np.bincount(flat_indices.ravel())
        nonzero = np.flatnonzero(weights > 0)
        row, offset = np.divmod(nonzero, stride)
        codes = (
            hist_ids[row] << _CLASS_BITS | offset // MAX_BINS + min_class
        ) << _CELL_BITS | offset % MAX_BINS
        return cls(codes, weights[nonzero], np.empty((len(codes), 0)))

    @classmethod
    def merged(cls, parts: Iterable["Histograms"]) -> "Histograms":
        """Sum ``parts``, dropping entries whose weights cancel to zero."""
        combined = cls(*map(np.concatenate, zip(*parts)))
        codes, weights, extremes = combined.take(combined.codes.argsort(kind="stable"))
        starts = run_starts(codes)
        low = np.minimum.reduceat(extremes[:, :1], starts)
        high = np.maximum.reduceat(extremes[:, 1:], starts)
        summed = cls(
            codes[starts], np.add.reduceat(weights, starts), np.hstack([low, high])
        )
        return summed.take(summed.weights != 0)

    @classmethod
    def unpack(cls, packed: bytes) -> "Histograms":
        """Deserialise the output of ``pack``."""
        byte_planes, extremes = pickle.loads(packed)
        byte_planes = np.frombuffer(
            pa.decompress(byte_planes, 16 * len(extremes), "zstd"), np.uint8
        )
        deltas, weights = (
            byte_planes.reshape(16, len(extremes)).T.copy().view(np.int64).T
        )
        return cls(deltas.cumsum(), weights, extremes)

    def pack(self) -> bytes:
        """Serialise to about a byte per entry: code deltas and weights are small, so most of their bytes are 0."""
        byte_planes = (
            np.column_stack([np.diff(self.codes, prepend=0), self.weights])
            .view(np.uint8)
            .T.tobytes()
        )
        return pickle.dumps(
            (pa.compress(byte_planes, "zstd", asbytes=True), self.extremes)
        )

    @property
    def lines(self) -> np.ndarray:
        """The histogram ID of each entry."""
        return self.codes >> _HISTOGRAM_SHIFT

    def take(self, indices: np.ndarray) -> "Histograms":
        """Select entries by index or boolean mask."""
        return Histograms(*(array[indices] for array in self))

    def moved(self, id_mapping: np.ndarray, sign: int = 1) -> "Histograms":
        """Remap histogram IDs and multiply weights by ``sign``, dropping histograms mapped to -1."""
        hist_ids = id_mapping[self.lines].astype(np.int64)
        codes = hist_ids << _HISTOGRAM_SHIFT | self.codes & (1 << _HISTOGRAM_SHIFT) - 1
        return Histograms(codes, sign * self.weights, self.extremes).take(hist_ids >= 0)

    def dealt(self, group_ids: np.ndarray) -> Iterator[tuple[int, bytes]]:
        """Partition the histograms by ``group_ids``, yielding each group ID with its serialised entries."""
        keys = group_ids[self.lines]
        order = keys.argsort(kind="stable")
        return (
            (int(keys[idx[0]]), self.take(idx).pack())
            for idx in np.split(order, run_starts(keys[order]))[1:]
        )

    def judge(
        self, node_ids: np.ndarray, with_prospects: bool
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a ``BOUNDARY_DTYPE`` record for each histogram with the best or tied-best split of its node.

        If ``with_prospects`` is set, the second array has a ``CANDIDATE_CELL_DTYPE`` record for every cell
        that might contain a threshold at least as good.
        """
        hist_ids = self.lines
        weights = self.weights.astype(float)
        cell_mask = (1 << _CELL_BITS) - 1
        prefix, suffix = _prefix_suffix_sums(weights, self.codes >> _CELL_BITS)
        keys, cell_idx = np.unique(
            hist_ids << _CELL_BITS | self.codes & cell_mask, return_inverse=True
        )
        hist_id = keys >> _CELL_BITS
        cell = keys & cell_mask
        size = np.bincount(cell_idx, weights)
        low = np.full(len(keys), np.inf)
        high = np.full(len(keys), -np.inf)
        if self.extremes.size:
            np.minimum.at(low, cell_idx, self.extremes[:, 0])
            np.maximum.at(high, cell_idx, self.extremes[:, 1])

        # Purity is the sum of squared class weights divided by the total weight.
        (left, right), increments = _prefix_suffix_sums(size, hist_id), np.bincount(
            cell_idx, weights * (2 * prefix + weights)
        )
        left_squares, remaining_squares = _prefix_suffix_sums(increments, hist_id)
        _, right_squares = _prefix_suffix_sums(
            np.bincount(cell_idx, weights * (2 * suffix + weights)), hist_id
        )
        left_purity = left_squares / np.maximum(left, 1)
        right_purity = right_squares / np.maximum(right, 1)
        purity = ((left_squares + increments) / (left + size) + right_purity) * (
            right > 0
        )
        total = left + size + right
        cutoff = _run_maxima(purity, node_ids[hist_id]) - TIE_TOLERANCE * total

        best = np.flatnonzero((purity >= cutoff) & (right > 0))
        best = best[run_starts(hist_id[best])]
        splits = np.zeros(len(best), BOUNDARY_DTYPE)
        splits["line"], splits["purity"] = hist_id[best], purity[best]
        splits["gain"] = np.maximum(
            purity - (left_squares + increments + remaining_squares) / total, 0
        )[best]
        splits["cells"] = np.column_stack([cell[best], cell[best + 1]])
        splits["values"] = np.column_stack([high[best], low[best + 1]])
        splits["weights"] = np.column_stack([left + size, right])[best]
        splits["leads"], splits["leaders"] = self._leading_classes(splits)
        if not with_prospects:
            return splits, np.zeros(0, CANDIDATE_CELL_DTYPE)

        def purity_slope(
            class_weight: np.ndarray, side_weight: np.ndarray, side_purity: np.ndarray
        ) -> np.ndarray:
            return (2 * class_weight - side_purity[cell_idx]) / np.maximum(
                side_weight, 1
            )[cell_idx]

        # Adding rows to a side changes its purity by their first-order term plus at most this curvature term.
        max_slope = np.maximum(
            purity_slope(prefix, left, left_purity),
            purity_slope(suffix, right, right_purity),
        )
        curvature = 2 * size**2 / (np.minimum(left, right) + size)
        bound = (
            left_purity
            + right_purity
            + np.bincount(cell_idx, weights * max_slope)
            + curvature
        )
        return splits, np.asarray(
            np.rec.fromarrays([hist_id, cell, low, high, bound], CANDIDATE_CELL_DTYPE)[
                bound >= cutoff
            ]
        )

    def _leading_classes(self, splits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the weight and index of the majority class on each side of each split."""
        entries = self.take(np.isin(self.lines, splits["line"]))
        split_idx = splits["line"].searchsorted(entries.lines)
        side = (
            entries.codes & (1 << _CELL_BITS) - 1 > splits["cells"][split_idx, 0]
        ).astype(np.int64)
        starts = run_starts(entries.codes >> _CELL_BITS << 1 | side)
        max_keys = np.zeros((len(splits), 2), np.int64)
        classes = entries.codes[starts] >> _CELL_BITS & (1 << _CLASS_BITS) - 1
        sort_keys = np.add.reduceat(entries.weights, starts) << _CLASS_BITS | classes
        np.maximum.at(max_keys, (split_idx[starts], side[starts]), sort_keys)
        return np.divmod(max_keys, 1 << _CLASS_BITS)


def _run_maxima(values: np.ndarray, run_ids: np.ndarray) -> np.ndarray:
    starts = run_starts(run_ids)
    return np.maximum.reduceat(values, starts).repeat(
        np.diff(starts, append=len(run_ids))
    )


def _prefix_suffix_sums(
    values: np.ndarray, run_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute exclusive prefix and suffix sums of whole-number ``values`` within each run.

    Very large totals use a doubling scan, since a cumulative sum across all runs would lose the precision
    of small values.
    """
    if values.sum() < 2**62:
        int_values = values.astype(np.int64)
        starts = run_starts(run_ids)
        cumulative = int_values.cumsum()
        sizes = np.diff(starts, append=len(run_ids))
        prefix = cumulative - int_values
        prefix -= prefix[starts].repeat(sizes)
        return prefix.astype(float), (
            cumulative[starts + sizes - 1].repeat(sizes) - cumulative
        ).astype(float)
    prefix, suffix = np.zeros((2, len(values)))
    step, is_same_run = 1, run_ids[1:] == run_ids[:-1]
    prefix[1:], suffix[:-1] = values[:-1] * is_same_run, values[1:] * is_same_run
    while is_same_run.any():
        prefix[step:] += prefix[:-step] * is_same_run
        suffix[:-step] += suffix[step:] * is_same_run
        step *= 2
        is_same_run = run_ids[step:] == run_ids[:-step]
    return prefix, suffix
