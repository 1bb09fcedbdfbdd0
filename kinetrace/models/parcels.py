"""Score batches of rows against a large partitioned forest, and merge the partial scores.

A batch (``party``) of a few thousand rows sends each forest partition one payload (``parcel``) with the rows that
have leaves there, and gets one partial result (``ballot``) back. Spark thus shuffles per batch rather than per row.
"""

import pickle
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from kinetrace.models.binning import bin_edges, gather_feature_values
from kinetrace.models.subtrees import Subtree
from kinetrace.operators.matrices import run_starts, to_lists


class RowPayload(NamedTuple):
    """Rows identified by their delta-encoded batch positions (``places``), with one row of ``bins`` per feature.

    Attributes:
        values: Exact feature values for bins that contain a split threshold, ordered by row and then feature.
        vectors: For each (row, tree) pair, the row's index in this payload, delta-encoded.
        roots: For each (row, tree) pair, the leaf reached in the top levels of the tree.
    """

    places: np.ndarray
    ids: np.ndarray
    bins: np.ndarray
    values: np.ndarray
    vectors: np.ndarray
    roots: np.ndarray


class Resolution(NamedTuple):
    """Each feature's upper bin edges (``tops``), and whether each bin contains a split threshold (``divides``)."""

    tops: np.ndarray
    divides: np.ndarray

    @classmethod
    def of(cls, cuts: np.ndarray, split_bins: np.ndarray) -> "Resolution":
        """Build from ``cuts`` and the result of ``find_split_bins`` for all splits in the forest."""
        upper_edges = bin_edges(cuts)[:, 1:].copy()
        return cls(
            upper_edges,
            np.bincount(split_bins, minlength=upper_edges.size).reshape(
                upper_edges.shape
            )
            > 0,
        )

    def needed(self, bins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the feature and row indices where an exact value is required, ordered by row and then feature."""
        features = np.flatnonzero(self.divides.any(axis=1))
        row_indices, positions = np.nonzero(
            gather_feature_values(self.divides, features[:, None], bins[features]).T
        )
        return features[positions], row_indices

    def restored(self, bins: np.ndarray, exact_values: np.ndarray) -> np.ndarray:
        """Reconstruct values from ``bins`` and ``exact_values`` that follow the original decision paths."""
        values = np.empty(bins.shape)
        for feature_bins, upper_edges, feature_values in zip(bins, self.tops, values):
            upper_edges.take(feature_bins, out=feature_values, mode="clip")
        values[self.needed(bins)] = exact_values
        return values


def pack_payloads(
    ids: np.ndarray,
    bins: np.ndarray,
    values: np.ndarray,
    leaves: np.ndarray,
    partitions: np.ndarray,
    resolution: Resolution,
) -> Iterator[tuple[int, bytes]]:
    """Yield a batch's payload per partition. ``leaves`` and their ``partitions`` have a row per tree; -1 means none."""
    order = (
        partitions.ravel()
        .astype(np.min_scalar_type(-partitions.max() - 2))
        .argsort(kind="stable")
    )
    for flat_indices in np.split(order, run_starts(partitions.take(order)))[1:]:
        if (partition := int(partitions.take(flat_indices[0]))) < 0:
            continue
        row_indices = flat_indices % len(ids)
        is_sent = np.bincount(row_indices) > 0
        positions = np.flatnonzero(is_sent).astype(np.int32)
        payload_indices = (is_sent.cumsum(dtype=np.int32) - 1)[row_indices]
        payload_bins = bins.take(positions, axis=1)
        features, exact_rows = resolution.needed(payload_bins)
        exact_values = values[features, positions[exact_rows]]
        payload = RowPayload(
            _delta_encode(positions),
            ids[positions],
            payload_bins,
            exact_values,
            _delta_encode(payload_indices),
            leaves.take(flat_indices),
        )
        yield partition, pickle.dumps(tuple(payload))


def score_payloads(
    payloads: pa.Table, subtrees: pa.Table, resolution: Resolution, class_count: int
) -> pa.Table:
    """Score each payload, summing every row's class probabilities over one partition's ``subtrees``."""
    if not payloads.num_rows or not subtrees.num_rows:
        return pa.table(
            {"party": pa.array([], pa.int64()), "ballot": pa.array([], pa.binary())}
        )
    (merged_trees, offsets), roots, partial_scores = (
        Subtree.side_by_side(subtrees),
        subtrees["root"].to_numpy(),
        [],
    )
    score = merged_trees.voter()
    offset_by_root = np.zeros(roots.max() + 1, np.int32)
    offset_by_root[roots] = offsets
    for serialised in payloads["parcel"]:
        payload = RowPayload(*pickle.loads(serialised.as_buffer()))
        values = resolution.restored(payload.bins, payload.values)
        row_indices, classes, probabilities = score(
            values, payload.vectors.cumsum(), offset_by_root[payload.roots]
        )
        totals = np.bincount(row_indices * class_count + classes, probabilities)
        indices = np.flatnonzero(totals > 0)
        partial_scores.append(
            pa.array(
                [
                    pickle.dumps(
                        (
                            payload.places,
                            payload.ids,
                            _delta_encode(indices),
                            totals[indices],
                        )
                    )
                ]
            )
        )
    return pa.table(
        {"party": payloads["row_id"], "ballot": pa.chunked_array(partial_scores)}
    )


def merge_partial_scores(
    partial_scores: Iterable[bytes], batch_size: int, class_count: int
) -> pa.RecordBatch:
    """Merge a batch's partial scores into a class ``probability`` vector per ``row_id``."""
    ids = np.zeros(batch_size, np.int64)
    totals = np.zeros((batch_size, class_count))
    for position_deltas, payload_ids, index_deltas, scores in map(
        pickle.loads, partial_scores
    ):
        positions, (row_indices, classes) = position_deltas.cumsum(), np.divmod(
            index_deltas.cumsum(dtype=np.int32), class_count
        )
        ids[positions] = payload_ids
        totals.ravel()[positions[row_indices] * class_count + classes] += scores
    sums = totals.sum(axis=1)
    return pa.record_batch(
        {
            "row_id": ids[sums > 0],
            "probability": to_lists(totals[sums > 0] / sums[sums > 0, None]),
        }
    )


def _delta_encode(values: np.ndarray) -> np.ndarray:
    """Delta-encode mostly ascending values so that they compress well."""
    return np.diff(values, prepend=0).astype(np.int32)
