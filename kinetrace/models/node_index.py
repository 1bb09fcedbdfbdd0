"""Track each binned row's node in every tree, to avoid copying the rows per tree."""

import sys
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from kinetrace.models.binning import Block, max_block_rows
from kinetrace.models.subtrees import TreeArrays, TreeParams
from kinetrace.operators.matrices import (
    coalesce_batches,
    pack_rows,
    row_ranges,
    rows_per_batch,
    run_starts,
    unpack_rows,
)
from kinetrace.session import broadcast_checked

LocatedBlock = tuple[pa.Table, Block, Iterator[tuple[int, np.ndarray]]]

_COLUMNS = ["row_id", "class_no", "bins", "features"]
# A task holds packed and unpacked copies of the current block, and of the next one while reading it.
_COPIES = 4


@dataclass(frozen=True)
class NodeIndex:
    """Routes binned ``rows`` through the ``branches`` of ``trees``. The first nodes are the tree roots.

    The optional ``nodes`` column holds each row's node in every tree as of the last save.
    """

    rows: DataFrame
    cuts: np.ndarray
    trees: np.ndarray
    branches: TreeArrays

    def locator(
        self, max_rows: int = sys.maxsize
    ) -> Callable[[Iterator[pa.RecordBatch]], Iterator[LocatedBlock]]:
        """Return an executor-side function that yields each block, packed and unpacked, with its leaves per tree."""
        spark = self.rows.sparkSession
        row_limit = min(
            max_block_rows(spark, _COPIES * len(self.cuts) + len(self.trees)), max_rows
        )
        get_broadcast = broadcast_checked(
            spark, (self.cuts, self.trees, self.branches), "The top of the forest"
        )

        def find_leaves(
            table: pa.Table, block: Block
        ) -> Iterator[tuple[int, np.ndarray]]:
            (_, trees, branches), row_indices = get_broadcast(), np.arange(len(table))
            starts = (
                unpack_rows(table["nodes"], np.int32).T
                if "nodes" in table.column_names
                else range(len(trees))
            )
            return (
                (tree, branches.descend(block.values, row_indices, start))
                for tree, start in zip(trees, starts)
            )

        def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[LocatedBlock]:
            for table in coalesce_batches(batches, row_limit):
                block = Block.of(table, get_broadcast()[0])
                yield table.select(_COLUMNS), block, find_leaves(table, block)

        return locate

    def saved(self, store: Callable[[DataFrame], DataFrame]) -> "NodeIndex":
        """Checkpoint each row with its current leaves, so that later passes resume from them."""
        locate = self.locator()

        def update_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for table, _, leaves_by_tree in locate(batches):
                leaves = np.column_stack([nodes for _, nodes in leaves_by_tree])
                yield from table.append_column("nodes", pack_rows(leaves)).to_batches()

        schema = self.rows.select(*_COLUMNS, lit(b"").alias("nodes")).schema
        return replace(self, rows=store(self.rows.mapInArrow(update_nodes, schema)))

    def class_weights(self, leaf_mask: np.ndarray, params: TreeParams) -> DataFrame:
        """Sum the ``weight`` of each ``class_no`` per selected leaf (``root``) without shuffling the input rows."""
        locate = self.locator()
        get_leaf_mask = broadcast_checked(
            self.rows.sparkSession, leaf_mask, "The final leaves"
        )

        def sum_weights(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for _, block, leaves_by_tree in locate(batches):
                for tree, nodes in leaves_by_tree:
                    keys = nodes.astype(np.int64) << 32 | block.classes
                    sampled_keys = keys.repeat(
                        params.weights(block.ids, tree) * get_leaf_mask()[nodes]
                    )
                    yield pa.record_batch(
                        list(np.unique(sampled_keys, return_counts=True)),
                        ["pair", "weight"],
                    )

        totals_df = (
            self.rows.mapInArrow(sum_weights, "pair bigint, weight bigint")
            .groupBy("pair")
            .sum("weight")
        )
        key_exprs = (
            "int(shiftright(pair, 32)) AS root",
            "int(pair & 4294967295) AS class_no",
        )
        return totals_df.toDF("pair", "weight").selectExpr(*key_exprs, "weight")

    def visits(self, leaf_tasks: np.ndarray, params: TreeParams) -> DataFrame:
        """Emit each row once per task (``home``) that owns any of its leaves, listing those leaves in ``roots``.

        Only trees that sample the row count. ``leaf_tasks`` maps each leaf to its task, or -1 if it needs no rows.
        """
        locate = self.locator(rows_per_batch(len(self.cuts) + 4 * len(self.trees)))
        chunk_rows = rows_per_batch(len(self.cuts))
        get_leaf_tasks = broadcast_checked(
            self.rows.sparkSession, leaf_tasks, "The leaves' tasks"
        )

        def route_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            task_by_leaf = get_leaf_tasks()
            for table, block, leaves_by_tree in locate(batches):
                keys, roots = [], []
                for tree, nodes in leaves_by_tree:
                    is_sampled = params.weights(block.ids, tree) > 0
                    row_indices = np.flatnonzero(
                        (task_by_leaf[nodes] >= 0) & is_sampled
                    )
                    keys.append(
                        task_by_leaf[nodes[row_indices]].astype(np.int64) << 32
                        | row_indices
                    )
                    roots.append(nodes[row_indices])
                keys, [batch] = (
                    np.concatenate(keys),
                    table.combine_chunks().to_batches(),
                )
                order = keys.argsort(kind="stable")
                starts = run_starts(keys[order])
                offsets = np.append(starts, len(keys)).astype(np.int32)
                root_lists = pa.ListArray.from_arrays(
                    offsets, np.concatenate(roots)[order]
                )
                for chunk in row_ranges(len(starts), chunk_rows):
                    tasks, row_indices = np.divmod(keys[order[starts[chunk]]], 1 << 32)
                    columns = batch.take(row_indices).columns
                    yield pa.record_batch(
                        [*columns, tasks.astype(np.int32), root_lists[chunk]],
                        [*_COLUMNS, "home", "roots"],
                    )

        schema = self.rows.selectExpr(
            *_COLUMNS, "0 AS home", "array(int(NULL)) AS roots"
        ).schema.toNullable()
        return self.rows.mapInArrow(route_rows, schema)
