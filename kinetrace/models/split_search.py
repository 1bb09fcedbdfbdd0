"""Distributed histogram-based split search for many tree nodes at once, without shuffling their rows.

When a parent already has a histogram for a feature, only the lower-weight child is counted, and its sibling's
histogram is derived by subtraction. An exact search re-bins within the node, refining only the bins whose upper
bound allows a better threshold (Alsabti, Ranka and Singh, 1998), until each holds a single value.

Throughout this module, a line is the histogram of one (node, feature) pair.
"""

import pickle
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from kinetrace.models.binning import Block, bin_edges, gather_feature_values
from kinetrace.models.histograms import BOUNDARY_DTYPE, CANDIDATE_CELL_DTYPE, Histograms
from kinetrace.models.node_index import NodeIndex
from kinetrace.models.subtrees import LEAF, TIE_TOLERANCE, TreeParams
from kinetrace.models.value_counts import midpoints
from kinetrace.operators.matrices import row_ranges, run_starts
from kinetrace.operators.merging import merge_by_key, summarise_partitions
from kinetrace.session import broadcast_checked

_FINE_CELLS = 1 << 16
_MIN_GROUP_ENTRIES = 1 << 16
_MAX_GROUP_ENTRIES = 1 << 19
# A task counts about this many values per batch, and flushes its buffer once it holds this many entries.
_VALUES_PER_BATCH = 1 << 18


class Nodes(NamedTuple):
    """Metadata for every node created so far. A root is its own ``parent`` and ``sibling``."""

    weight: np.ndarray
    parent: np.ndarray
    sibling: np.ndarray


class StoredHistograms(NamedTuple):
    """The stored histograms of a pass, with each line's (node, feature) pair encoded as an ascending integer key."""

    pairs: np.ndarray
    table: DataFrame


@dataclass(frozen=True)
class _HistogramPlan:
    """The histograms to compute in a pass, indexed by line.

    Attributes:
        slot: The feature's index among the node's candidate features, or -1 if only its sibling needs the line.
        group: The task that merges and evaluates the line. Siblings' lines for the same feature share a group.
        is_counted: Whether tasks build the line by counting rows.
        subtracted_from: The sibling's line that is derived by subtracting this one, or -1.
        prospects: In a refinement pass, the value ranges to subdivide. Each gap between them is one cell.
    """

    node: np.ndarray
    feature: np.ndarray
    slot: np.ndarray
    group: np.ndarray
    is_counted: np.ndarray
    subtracted_from: np.ndarray
    prospects: np.ndarray | None = None

    def fine_cells(self, lines: np.ndarray, values: np.ndarray) -> np.ndarray:
        """Return each value's cell index for a refinement pass. Ranges that are already pruned get odd indices."""
        ranges = self.prospects
        start, end = (
            ranges["line"].searchsorted(lines, side) for side in ("left", "right")
        )
        # Complex numbers act as a composite sort key: line first, then value.
        position = (ranges["line"] + 1j * ranges["low"]).searchsorted(
            lines + 1j * values, "right"
        )
        low = ranges["low"][position - 1]
        high = ranges["high"][position - 1]
        cell_count = np.maximum(_FINE_CELLS // (end - start), 1)
        scale = np.where(np.maximum(-low, high) > 1, 0.5, 1)
        span = np.where(low < high, high * scale - low * scale, 1)
        local_cell = (
            (values.clip(low, high) * scale - low * scale) / span * cell_count
        ).astype(np.int64)
        offset = np.where(values > high, 2 * cell_count + 1, 2 * local_cell)
        return (position - start) * 2 * (cell_count + 1) + np.where(
            position > start, offset, 1
        )

    def histograms(
        self, block: Block, vectors: np.ndarray, nodes: np.ndarray
    ) -> Iterator[Histograms]:
        """Yield the counted histograms of the ``nodes`` that ``vectors`` belong to, in batches of bounded size."""
        order = nodes.argsort()
        buffer = []
        entry_count = 0
        starts = run_starts(nodes[order])
        line_starts, line_ends = (
            self.node.searchsorted(nodes[order[starts]], side)
            for side in ("left", "right")
        )
        for node_vectors, start, end in zip(
            np.split(vectors[order], starts[1:]), line_starts, line_ends
        ):
            counted = start + np.flatnonzero(self.is_counted[start:end])
            classes = block.classes[node_vectors]
            for part in row_ranges(
                len(counted), max(_VALUES_PER_BATCH // len(node_vectors), 1)
            ):
                lines = counted[part]
                indices = self.feature[lines, None], node_vectors
                if self.prospects is None:
                    buffer.append(
                        Histograms.of_bins(
                            lines, classes, gather_feature_values(block.bins, *indices)
                        )
                    )
                else:
                    line = lines.repeat(len(node_vectors))
                    values = gather_feature_values(block.values, *indices).ravel()
                    cells = self.fine_cells(line, values)
                    buffer.append(
                        Histograms.of(line, np.tile(classes, len(lines)), cells, values)
                    )
                entry_count += len(buffer[-1].codes)
                if entry_count >= _VALUES_PER_BATCH:
                    yield Histograms(*map(np.concatenate, zip(*buffer)))
                    buffer, entry_count = [], 0
        if buffer:
            yield Histograms(*map(np.concatenate, zip(*buffer)))


class SplitSearch:
    """Split search for one tree level. Afterwards, ``counted`` holds the histograms the next level subtracts from."""

    def __init__(
        self,
        index: NodeIndex,
        params: TreeParams,
        nodes: Nodes,
        parent_histograms: StoredHistograms | None,
        store: Callable[[DataFrame], DataFrame],
        most_entries: int,
    ) -> None:
        self._index = index
        self._growth = params
        self._nodes = nodes
        self._store = store
        self._inherited = parent_histograms
        self._most_entries = most_entries
        self.counted: StoredHistograms | None = None

    def __call__(
        self, nodes: np.ndarray, features: np.ndarray, is_exact: bool
    ) -> np.ndarray:
        """Return each node's best feature among ``features``, its threshold and gain, and three (left, right) pairs.

        The pairs are the children's total weights, majority classes and majority class weights.
        """
        cuts = self._index.cuts
        is_first = self.counted is None
        plan, parent_to_child = self._plan(
            nodes, features, self._inherited if is_first else None
        )
        scored_df = self._pass(plan, parent_to_child, is_exact, is_kept=is_first)
        if is_first:
            scored_df = self._store(scored_df)
            self.counted = StoredHistograms(
                plan.node * len(cuts) + plan.feature, scored_df
            )
        splits, candidates = self._contenders(
            plan, scored_df, np.zeros(0, BOUNDARY_DTYPE)
        )
        edges = bin_edges(cuts)
        indices = (plan.feature[candidates["line"]], candidates["cell"])
        candidates["low"], candidates["high"] = (
            np.nextafter(edges[indices], np.inf),
            edges[:, 1:][indices],
        )
        unresolved = candidates["line"]
        while len(unresolved):
            is_counted = np.bincount(unresolved, minlength=len(plan.node)) > 0
            no_line = np.full(len(plan.node), -1)
            ranges = candidates[is_counted[candidates["line"]]]
            refined_plan = replace(
                plan, is_counted=is_counted, subtracted_from=no_line, prospects=ranges
            )
            scored_df = self._pass(refined_plan, None, is_exact, is_kept=False)
            splits, candidates = self._contenders(
                plan, scored_df, splits[~is_counted[splits["line"]]]
            )
            candidates = candidates[candidates["cell"] % 2 == 0]
            unresolved = candidates["line"][candidates["low"] < candidates["high"]]

        splits = splits[
            np.lexsort((plan.slot[splits["line"]], plan.node[splits["line"]]))
        ]
        splits = splits[run_starts(plan.node[splits["line"]])]
        feature = plan.feature[splits["line"]]
        threshold = (
            midpoints(*splits["values"].T)
            if is_exact
            else cuts[feature, (splits["cells"].sum(axis=1) - 1) // 2]
        )
        result = np.full((len(nodes), 9), LEAF, dtype=float)
        columns = (
            feature,
            threshold,
            splits["gain"],
            splits["weights"],
            splits["leaders"],
            splits["leads"],
        )
        result[nodes.searchsorted(plan.node[splits["line"]])] = np.column_stack(columns)
        return result

    def _plan(
        self,
        nodes: np.ndarray,
        features: np.ndarray,
        parent_histograms: StoredHistograms | None,
    ) -> tuple[_HistogramPlan, np.ndarray | None]:
        """Plan the initial pass and map each parent line to the child line derived from it."""
        width, (weight, parent, sibling) = len(self._index.cuts), self._nodes
        node_pairs, parent_pairs, sibling_pairs = (
            np.array([nodes, parent[nodes], sibling[nodes]])[..., None] * width
            + features
        )
        weight_diff = weight[nodes] - weight[sibling[nodes]]
        is_heavier = (weight_diff > 0) | (weight_diff == 0) & (nodes > sibling[nodes])
        is_derived = is_heavier[:, None] & np.isin(
            parent_pairs, parent_histograms.pairs if parent_histograms else []
        )
        pairs = np.union1d(node_pairs, sibling_pairs[is_derived])
        (node, feature), derived = np.divmod(pairs, width), pairs.searchsorted(
            node_pairs[is_derived]
        )

        slot, subtracted_from = np.full((2, len(pairs)), -1, np.int32)
        slot[pairs.searchsorted(node_pairs)] = np.arange(features.shape[1])
        subtracted_from[pairs.searchsorted(sibling_pairs[is_derived])] = derived
        _, sibling_group = np.unique(
            parent[node] * width + feature, return_inverse=True
        )
        entry_counts = np.bincount(
            sibling_group, np.minimum(weight[node], self._most_entries)
        )
        target_size = (
            entry_counts.sum()
            / self._index.rows.sparkSession.sparkContext.defaultParallelism
        )
        group = (entry_counts.cumsum() - entry_counts) // np.clip(
            target_size, _MIN_GROUP_ENTRIES, _MAX_GROUP_ENTRIES
        )
        is_counted = np.bincount(derived, minlength=len(pairs)) == 0
        plan = _HistogramPlan(
            node,
            feature,
            slot,
            group.astype(np.int32)[sibling_group],
            is_counted,
            subtracted_from,
        )
        if not len(derived):
            return plan, None
        parent_to_child = np.full(len(parent_histograms.pairs), -1, np.int32)
        parent_to_child[
            parent_histograms.pairs.searchsorted(parent_pairs[is_derived])
        ] = derived
        return plan, parent_to_child

    def _pass(
        self,
        plan: _HistogramPlan,
        parent_to_child: np.ndarray | None,
        is_exact: bool,
        is_kept: bool,
    ) -> DataFrame:
        """Return the result of ``Histograms.judge`` for each group of lines, plus the histograms if ``is_kept``."""
        index = self._index
        params = self._growth
        spark = self._index.rows.sparkSession
        locate = index.locator()
        get_broadcast = broadcast_checked(
            spark, (plan, parent_to_child), "The lines of a level"
        )

        def build_histograms(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[tuple[int, bytes]]:
            task_plan, _ = get_broadcast()
            is_counted = np.append(
                np.bincount(task_plan.node[task_plan.is_counted]) > 0, False
            )
            for _, block, by_tree in locate(batches):
                for tree, nodes in by_tree:
                    vectors = np.flatnonzero(is_counted.take(nodes, mode="clip"))
                    vectors = vectors.repeat(params.weights(block.ids[vectors], tree))
                    for histograms in task_plan.histograms(
                        block, vectors, nodes[vectors]
                    ):
                        yield from histograms.dealt(task_plan.group)

        def remap_parent_histograms(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[tuple[int, bytes]]:
            task_plan, child_lines = get_broadcast()
            for packed in (
                value for batch in batches for value in batch["histograms"].to_pylist()
            ):
                yield from Histograms.unpack(packed).moved(child_lines).dealt(
                    task_plan.group
                )

        def merge(_: int, parts: Iterator[bytes]) -> Iterator[bytes]:
            yield Histograms.merged(map(Histograms.unpack, parts)).pack()

        def score_splits(
            _: int, parts: Iterator[bytes]
        ) -> Iterator[tuple[bytes, bytes]]:
            (task_plan, _), summed = get_broadcast(), Histograms.merged(
                map(Histograms.unpack, parts)
            )
            complete = Histograms.merged(
                [summed, summed.moved(task_plan.subtracted_from, sign=-1)]
            )
            candidates = complete.take(task_plan.slot[complete.lines] >= 0)
            if len(candidates.codes):
                yield pickle.dumps(candidates.judge(task_plan.node, is_exact)), (
                    complete.pack() if is_kept else b""
                )

        summaries = summarise_partitions(index.rows, build_histograms)
        if parent_to_child is not None:
            summaries = summaries.union(
                summarise_partitions(
                    self._inherited.table.select("histograms"), remap_parent_histograms
                )
            )
        return merge_by_key(
            summaries,
            int(plan.group.max()) + 1,
            merge,
            score_splits,
            "found binary, histograms binary",
        )

    def _contenders(
        self, plan: _HistogramPlan, scored_df: DataFrame, prior_splits: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Collect the splits and candidate cells that can match or beat their node's best split across all groups."""
        results = [
            pickle.loads(payload) for (payload,) in scored_df.select("found").collect()
        ]
        splits, candidates = map(
            np.concatenate,
            zip((prior_splits, np.zeros(0, CANDIDATE_CELL_DTYPE)), *results),
        )
        best_purity = np.zeros(len(self._nodes.weight))
        np.maximum.at(best_purity, plan.node[splits["line"]], splits["purity"])
        min_purity = (best_purity - TIE_TOLERANCE * self._nodes.weight)[plan.node]
        candidates = candidates[candidates["bound"] >= min_purity[candidates["line"]]]
        return splits[splits["purity"] >= min_purity[splits["line"]]], np.sort(
            candidates, order=["line", "cell"]
        )
