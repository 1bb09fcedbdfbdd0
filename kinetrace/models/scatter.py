"""Scatter matrices in factored form, which never use more memory than their input rows.

A *root* is any matrix ``R`` for which ``R.T @ R`` is the scatter matrix, such as the centred rows. Roots are
merged by stacking, and reduced by QR decomposition when they have more rows than columns (Demmel et al., 2012).
"""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from kinetrace.models.base import TrainRows
from kinetrace.operators.matrices import to_dense, split_batches, row_ranges, to_rows
from kinetrace.operators.merging import merge_by_key, summarise_partitions
from kinetrace.session import broadcast_checked, check_broadcast_size

_STRIP_CELLS = 1 << 19
_MAX_BUFFERED_CELLS = 1 << 24


class _ScatterRoot:
    def __init__(self) -> None:
        self._parts: list[np.ndarray] = []
        self.cells = 0

    def add(self, rows: np.ndarray) -> None:
        self._parts.append(rows)
        self.cells += rows.size
        if self.cells > 2 * rows.shape[1] ** 2:
            self._parts = [np.linalg.qr(self.matrix(), mode="r")]
            self.cells = self._parts[0].size

    def matrix(self) -> np.ndarray:
        return np.vstack(self._parts)


def strips_of(matrix: np.ndarray) -> list[slice]:
    """Return one or more row slices, each small enough to serialise as a single value."""
    return list(
        row_ranges(len(matrix), max(_STRIP_CELLS // max(matrix.shape[1], 1), 1))
    ) or [slice(0, 0)]


def map_scatter_roots(
    train: TrainRows,
    class_pools: np.ndarray,
    feature_masks: np.ndarray,
    finalise: Callable[[int, np.ndarray], Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Apply ``finalise`` to each pool's index and scatter root on the executors, and return the resulting rows.

    Args:
        class_pools: The pool each class contributes its within-class scatter to.
        feature_masks: The features each pool's root covers. All others must be constant within each of its classes.
    """
    spark = train.rows.sparkSession
    feature_counts = feature_masks.sum(axis=1)
    ranks = np.minimum(np.bincount(class_pools, train.moments.counts), feature_counts)
    check_broadcast_size(
        spark, int(8 * (ranks * feature_counts).max()), "The factor of one covariance"
    )
    get_broadcast = broadcast_checked(
        spark, (train.moments.means, class_pools, feature_masks), "The class means"
    )

    def serialise(root: _ScatterRoot) -> list[bytes]:
        matrix = root.matrix()
        return [matrix[chunk].tobytes() for chunk in strips_of(matrix)]

    def compute_partial_roots(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int, bytes]]:
        (means, pools, masks), roots = get_broadcast(), defaultdict(_ScatterRoot)
        for batch in split_batches(batches, means.shape[1]):
            features = to_rows(batch["features"])
            classes = batch["class_no"].to_numpy()
            for class_no in np.unique(classes):
                cols = np.flatnonzero(masks[pools[class_no]])
                roots[int(pools[class_no])].add(
                    to_dense(features[classes == class_no], cols)
                    - means[class_no, cols]
                )
            if sum(root.cells for root in roots.values()) > _MAX_BUFFERED_CELLS:
                yield from (
                    (pool, chunk)
                    for pool in list(roots)
                    for chunk in serialise(roots.pop(pool))
                )
        yield from (
            (pool, chunk) for pool, root in roots.items() for chunk in serialise(root)
        )

    def merge_chunks(pool: int, chunks: Iterator[bytes]) -> _ScatterRoot:
        root = _ScatterRoot()
        for values in map(np.frombuffer, chunks):
            root.add(
                values.reshape(
                    len(values) // max(feature_counts[pool], 1), feature_counts[pool]
                )
            )
        return root

    return merge_by_key(
        summarise_partitions(
            train.rows.select("class_no", "features"), compute_partial_roots
        ),
        len(feature_masks),
        lambda pool, chunks: serialise(merge_chunks(pool, chunks)),
        lambda pool, chunks: finalise(pool, merge_chunks(pool, chunks).matrix()),
        schema,
    )
