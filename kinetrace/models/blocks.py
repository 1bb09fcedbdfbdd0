"""Training data cached as NumPy blocks for iterative algorithms that make on the order of a hundred passes.

This is the library's only use of RDDs. A DataFrame would plan a query and convert every row to
Arrow on each pass; here a pass just sums dense arrays, as in MLlib's own solvers. If an executor is lost,
its blocks are recomputed from the latest checkpoint on shared storage, or else from the training set.
"""

import math
import pickle
from collections.abc import Callable, Iterable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel

from kinetrace.models.base import TrainRows
from kinetrace.models.binning import unpack_bins
from kinetrace.operators.matrices import Matrix, rebatch_exact, row_ranges, to_rows
from kinetrace.operators.merging import FAN_IN, emit_rows
from kinetrace.sources.storage import resolve_hadoop_path, get_checkpoint_dir

Arrays = tuple[np.ndarray, ...]
Choice = TypeVar("Choice")

_BLOCK_ROWS = 1024
_PART_BYTES = 8 << 20


class Blocks:
    """A context manager that caches ``prepare(features, classes)`` for each block of rows on the executors.

    If ``binned`` is set, ``prepare`` receives the shared bins (one row per feature) instead of the raw features.
    """

    def __init__(
        self,
        train: TrainRows,
        prepare: Callable[[Matrix, np.ndarray], Arrays],
        binned: bool = False,
        block_rows: int = _BLOCK_ROWS,
    ) -> None:
        df = train.binned().rows if binned else train.rows
        column, unpack = ("bins", unpack_bins) if binned else ("features", to_rows)

        def serialise_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[tuple[bytes]]:
            for block in rebatch_exact(batches, block_rows):
                yield (
                    pickle.dumps(
                        prepare(unpack(block[column]), block["class_no"].to_numpy())
                    ),
                )

        blocks_df = emit_rows(
            train.for_many_passes(df).select("class_no", column),
            serialise_blocks,
            "block binary",
        )
        self._spark = df.sparkSession
        self._checkpoint = None
        self._blocks = _persist_blocks(
            blocks_df.rdd.map(lambda row: pickle.loads(row.block))
        )

    def __enter__(self) -> "Blocks":
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._blocks.unpersist()
        self._replace_checkpoint(None)

    def sum(self, compute_stats: Callable[..., np.ndarray]) -> np.ndarray:
        """Sum ``compute_stats(*block)`` over all blocks with a tree reduction."""
        stats_rdd = self._blocks.map(lambda block: compute_stats(*block))
        depth = math.ceil(math.log(max(stats_rdd.getNumPartitions(), 2), FAN_IN))
        return stats_rdd.treeReduce(np.add, depth)

    def decide(
        self,
        compute_stats: Callable[..., Iterable[np.ndarray]],
        finalise: Callable[[slice, np.ndarray], Choice],
        slices: list[slice],
    ) -> list[Choice]:
        """Sum the per-slice arrays from ``compute_stats(*block)`` over all blocks and apply ``finalise`` to each sum.

        The sums stay on the executors unless there is only one slice, which ``partition_ranges`` keeps small.
        """
        if len(slices) == 1:
            return [
                finalise(
                    slices[0],
                    self.sum(lambda *block: next(iter(compute_stats(*block)))),
                )
            ]

        def sum_partition(
            partition_id: int, blocks: Iterable[Arrays]
        ) -> Iterable[tuple[tuple[int, int], np.ndarray]]:
            totals: dict[tuple[int, int], np.ndarray] = {}
            for block in blocks:
                for slice_index, stats in enumerate(compute_stats(*block)):
                    totals[slice_index, partition_id] = (
                        totals.get((slice_index, partition_id), 0) + stats
                    )
            return totals.items()

        sums = self._blocks.mapPartitionsWithIndex(sum_partition)
        num_groups = self._blocks.getNumPartitions()
        for _ in range(math.ceil(math.log(max(num_groups, 2), FAN_IN))):
            num_groups = math.ceil(num_groups / FAN_IN)
            rekeyed = sums.map(
                lambda item: ((item[0][0], item[0][1] // FAN_IN), item[1])
            )
            sums = rekeyed.reduceByKey(
                np.add,
                len(slices) * num_groups,
                lambda key: key[0] + len(slices) * key[1],
            )
        results = sums.map(
            lambda item: (item[0][0], finalise(slices[item[0][0]], item[1]))
        ).collectAsMap()
        return [results[slice_index] for slice_index in range(len(slices))]

    def update(
        self, transform: Callable[..., Arrays], checkpoint: bool = False
    ) -> None:
        """Apply ``transform(*block)`` to every block. ``checkpoint`` truncates lineage so past updates never rerun."""
        old_rdd = self._blocks
        new_rdd = self._blocks.map(lambda block: transform(*block))
        if checkpoint:
            if not new_rdd.context.getCheckpointDir():
                new_rdd.context.setCheckpointDir(get_checkpoint_dir(self._spark))
            new_rdd.checkpoint()
        self._blocks = _persist_blocks(new_rdd)
        old_rdd.unpersist()
        if checkpoint:
            self._replace_checkpoint(new_rdd.getCheckpointFile())

    def _replace_checkpoint(self, new_checkpoint: str | None) -> None:
        """Delete the previous checkpoint, which is no longer needed, and record the new one."""
        if self._checkpoint:
            fs, path = resolve_hadoop_path(self._spark, self._checkpoint)
            fs.delete(path, True)
        self._checkpoint = new_checkpoint


def partition_ranges(count: int, bytes_per_item: int) -> list[slice]:
    """Split ``count`` labels or features into ranges whose sums are small enough to reduce and evaluate on one node."""
    return list(row_ranges(count, max(_PART_BYTES // bytes_per_item, 1)))


def _persist_blocks(blocks: RDD) -> RDD:
    blocks.persist(StorageLevel.MEMORY_AND_DISK).count()
    return blocks
