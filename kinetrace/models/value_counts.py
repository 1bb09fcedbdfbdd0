"""Compute bin thresholds for each feature from exact histograms that can be merged in any order.

Low-cardinality features are counted per distinct value. Otherwise, values with the same bit prefix share a histogram
*cell*, using the longest prefix that stays within the cell limit. The prefix length depends only on the values, so
merging partial histograms gives exactly the histogram of the full dataset. Cells with more rows than an average bin
are refined in another pass.
"""

import math
import pickle
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from kinetrace.operators.matrices import (
    Matrix,
    coalesce_batches,
    rows_per_batch,
    run_starts,
    to_rows,
)
from kinetrace.operators.merging import merge_by_key, summarise_partitions
from kinetrace.session import broadcast_checked, check_broadcast_size

MAX_BINS = 256
MAX_CELLS = 8192

_COUNTS_PER_TASK = 256


class Cells(NamedTuple):
    """Sorted histogram with each cell's minimum, maximum and count. A cell's values differ only in the low ``bits`` bits."""

    low: np.ndarray
    high: np.ndarray
    count: np.ndarray
    bits: int

    @classmethod
    def merged(cls, partials: Iterable["Cells"], max_cells: int) -> "Cells":
        """Merge partial histograms at the finest resolution that gives at most ``max_cells`` cells."""
        *arrays, bits = zip(*partials)
        low, high, count = map(np.concatenate, arrays)
        order = low.argsort(kind="stable")
        bit_patterns = low[order].view(np.uint64)
        bit_diffs = bit_patterns[1:] ^ bit_patterns[:-1]
        min_shift = (
            int(np.partition(bit_diffs, -max_cells)[-max_cells]).bit_length()
            if len(bit_patterns) > max_cells
            else 0
        )
        starts = run_starts(bit_patterns >> np.uint64(max(*bits, min_shift)))
        high = np.maximum.reduceat(high[order], starts)
        count = np.add.reduceat(count[order], starts)
        return cls(low[order[starts]], high, count, max(*bits, min_shift))

    def cuts(self) -> np.ndarray:
        """Return ``MAX_BINS - 1`` ascending thresholds, each midway between adjacent values.

        Each cell gets its own bin if there are enough bins. Otherwise, only cells with more than twice the
        average bin's row count do, and the remaining thresholds divide the other rows evenly.
        """
        if len(self.count) == 1:
            return self.high.repeat(MAX_BINS - 1)
        is_frequent = self.count * MAX_BINS > 2 * self.count.sum()
        remaining_bins = MAX_BINS - 2 * is_frequent.sum()
        cumulative_counts = (self.count * ~is_frequent).cumsum()
        bin_ids = cumulative_counts * remaining_bins // max(cumulative_counts[-1], 1)
        ends_bin = (
            is_frequent
            | (np.diff(bin_ids, prepend=0) > 0) & (bin_ids < remaining_bins)
            | (len(bin_ids) <= MAX_BINS)
        )
        boundaries = np.flatnonzero(ends_bin[:-1] | is_frequent[1:])
        cut_indices = boundaries[
            (2 * np.arange(MAX_BINS - 1) + 1) * len(boundaries) // (2 * MAX_BINS - 2)
        ]
        return midpoints(self.high[cut_indices], self.low[cut_indices + 1])

    def crowded_edges(self) -> np.ndarray:
        """Return the edges of cells that have multiple distinct values and more rows than an average bin."""
        is_oversized = (self.low < self.high) & (
            self.count * MAX_BINS > self.count.sum()
        )
        return np.append(
            np.nextafter(self.low[is_oversized], -np.inf), self.high[is_oversized]
        )


def midpoints(lower: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """Return midpoints that lie in ``[lower, upper)``, even for adjacent doubles."""
    return np.clip(lower / 2 + upper / 2, lower, np.nextafter(upper, lower))


def fit_cuts(df: DataFrame, feature_count: int) -> np.ndarray:
    """Compute ``Cells.cuts`` for each feature of ``df``. The result is independent of the partitioning."""
    return fit_cuts_by_step(df.withColumn("step", lit(0)), feature_count, 1)[0]


def fit_cuts_by_step(df: DataFrame, feature_count: int, step_count: int) -> np.ndarray:
    """Compute ``fit_cuts`` on the rows up to and including each zero-based ``step``, in one pass unless cells need refining."""
    check_broadcast_size(
        df.sparkSession, 8 * step_count * feature_count * MAX_BINS, "The thresholds"
    )
    cuts = np.zeros((step_count, feature_count, MAX_BINS - 1))
    for step, edges in _count_and_fill_cuts(
        df, dict.fromkeys(range(feature_count), np.empty(0)), cuts
    ).items():
        cumulative_df = df.where(col("step") <= step).withColumn("step", lit(0))
        while edges:
            edges = _count_and_fill_cuts(cumulative_df, edges, cuts[step : step + 1])[0]
    return cuts


def _count_and_fill_cuts(
    df: DataFrame, edges: Mapping[int, np.ndarray], cuts: np.ndarray
) -> dict[int, dict[int, np.ndarray]]:
    """Build a histogram per interval for each feature in ``edges``, and update ``cuts`` in place for every step.

    Returns the refined edges of the features that need another pass, keyed by step.
    """
    spark, (step_count, feature_count, _), max_cells = (
        df.sparkSession,
        cuts.shape,
        MAX_CELLS,
    )
    task_count = max(
        spark.sparkContext.defaultParallelism,
        math.ceil(len(edges) * step_count / _COUNTS_PER_TASK),
    )
    key_count = min(task_count, feature_count)
    broadcast_edges = broadcast_checked(spark, edges, "The edges of the cells")

    def accumulate(
        histograms: dict, histogram_key: tuple[int, int, int], cells: Cells
    ) -> None:
        cell_limit = max(
            max_cells // (len(broadcast_edges()[histogram_key[0]]) + 1),
            min(max_cells, MAX_BINS),
        )
        histograms[histogram_key] = Cells.merged(
            filter(None, [histograms.get(histogram_key), cells]), cell_limit
        )

    def build_histograms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int, bytes]]:
        by_key: dict[int, dict] = defaultdict(dict)
        for table in coalesce_batches(batches, 4 * rows_per_batch(feature_count)):
            matrix = to_rows(table["features"])
            row_steps = table["step"].to_numpy()
            for step in np.unique(row_steps).tolist():
                for feature, values, counts in _distinct_values(
                    matrix[row_steps == step], broadcast_edges()
                ):
                    offsets = [
                        0,
                        *values.searchsorted(broadcast_edges()[feature], "right"),
                        len(values),
                    ]
                    for interval, span in enumerate(
                        slice(*bounds) for bounds in pairwise(offsets)
                    ):
                        if span.stop > span.start:
                            cells = Cells(values[span], values[span], counts[span], 0)
                            accumulate(
                                by_key[feature % key_count],
                                (feature, step, interval),
                                cells,
                            )
        return ((key, _packed(histograms)) for key, histograms in by_key.items())

    def merge_histograms(partials: Iterator[bytes]) -> dict:
        histograms: dict = {}
        for partial in partials:
            for histogram_key, cells in pickle.loads(partial).items():
                accumulate(histograms, histogram_key, Cells(*cells))
        return histograms

    def compute_cuts(_: int, partials: Iterator[bytes]) -> Iterator[tuple]:
        by_feature: dict[int, dict] = defaultdict(lambda: defaultdict(list))
        for (feature, step, interval), cells in merge_histograms(partials).items():
            by_feature[feature][step].append((interval, cells))
        for feature, by_step in by_feature.items():
            cumulative: dict = {}
            for step in range(min(by_step), step_count):
                for interval, cells in by_step[step]:
                    accumulate(cumulative, (feature, 0, interval), cells)
                combined = Cells(
                    *map(
                        np.concatenate,
                        zip(*(cumulative[key][:3] for key in sorted(cumulative))),
                    ),
                    0
                )
                yield step, feature, combined.cuts().tobytes(), combined.crowded_edges().tobytes()

    summaries = summarise_partitions(df.select("step", "features"), build_histograms)
    schema = "step int, feature int, cuts binary, crowded binary"
    cuts_df = merge_by_key(
        summaries,
        key_count,
        lambda _, partials: [_packed(merge_histograms(partials))],
        compute_cuts,
        schema,
    )
    refined_edges: dict[int, dict[int, np.ndarray]] = defaultdict(dict)
    for step, feature, feature_cuts, oversized_edges in zip(
        *cuts_df.toArrow().to_pydict().values()
    ):
        cuts[step, feature] = np.frombuffer(feature_cuts)
        if oversized_edges:
            refined_edges[step][feature] = np.union1d(
                edges[feature], np.frombuffer(oversized_edges)
            )
    return refined_edges


def _packed(histograms: Mapping[tuple, Cells]) -> bytes:
    return pickle.dumps({key: tuple(cells) for key, cells in histograms.items()})


def _distinct_values(
    matrix: Matrix, features: Iterable[int]
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each feature with its sorted distinct values and their counts. Adding 0 normalises -0.0 to 0.0."""
    if isinstance(matrix, np.ndarray):
        yield from (
            (feature, *np.unique(matrix[:, feature] + 0.0, return_counts=True))
            for feature in features
        )
        return
    order = matrix.columns.argsort()
    stored_values = matrix.values[order] + 0.0
    offsets = matrix.columns[order].searchsorted(np.arange(matrix.width + 1))
    for feature in features:
        feature_values = stored_values[offsets[feature] : offsets[feature + 1]]
        values, counts = np.unique(np.append(feature_values, 0), return_counts=True)
        counts[values == 0] += len(matrix) - len(feature_values) - 1
        yield feature, values[counts > 0], counts[counts > 0]
