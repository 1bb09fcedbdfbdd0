"""Fully grown decision trees and forests, whose size grows with the training set.

MLlib keeps every node in one JVM and scans all rows for each group of nodes, which does not scale
to depth 30. This module follows Panda, Herbach, Basu and Bayardo (2009) instead:

1. The top levels (the *crown*) are split level by level from class counts aggregated by Spark. Rows stay
   in place, annotated with their current node in each tree. Rows that end in a pure node are never
   shuffled. If all binned rows fit in one partition, the crown consists of the roots only.
2. The remaining small nodes are assigned to *leaf partitions* (the ``home`` column). A leaf partition is
   one task for nodes, from any trees, that hold similar rows. Each row is sent to it once, however many
   of the row's nodes it contains, and the subtrees are grown locally.

Trees are trained in *batches* (the ``wave`` column), sized so that their crowns can be broadcast. The
subtrees are stored in a table and broadcast for scoring up to a size limit. Above it, rows are routed to
*shards* instead: ranges of adjacent leaf partitions whose subtrees fit in one task, which computes a
partial score for each row. Predictions do not depend on any of these sizes or on the cluster size.
"""

import math
import pickle
import sys
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    expr,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    size,
    sort_array,
    struct,
)

from kinetrace.functions import sql_text
from kinetrace.models.base import Model, TrainRows, to_proportions
from kinetrace.models.binning import Block, find_split_bins, max_block_rows, to_bins
from kinetrace.models.crown import Crown, grow_crown
from kinetrace.models.node_index import NodeIndex
from kinetrace.models.parcels import (
    Resolution,
    score_payloads,
    merge_partial_scores,
    pack_payloads,
)
from kinetrace.models.subtrees import (
    LEAF,
    TreeArrays,
    TreeParams,
    Subtree,
    grow_subtree,
    is_worth_counting,
)
from kinetrace.operators.cogroup import cogroup_in_chunks
from kinetrace.operators.frames import union_all
from kinetrace.operators.matrices import (
    Matrix,
    to_dense,
    coalesce_batches,
    rebatch_exact,
    map_matrix,
    rows_per_batch,
    run_starts,
    to_rows,
)
from kinetrace.operators.merging import emit_rows
from kinetrace.session import (
    MAX_BROADCAST_NODES,
    MAX_GROUP_ROWS,
    SharedBroadcast,
    broadcast_checked,
    get_setting,
)
from kinetrace.sources.storage import materialise, scratch_tables

_MIN_PARTITION_ROWS = 4096
# Target nodes per leaf partition, unless they would be so small that aggregating costs more than shuffling.
_NODES_PER_HOME, _MIN_NODE_ROWS = 32, 128
# Estimated crown nodes per leaf-sized group of rows, allowing for unbalanced splits.
_NODES_PER_LEAF = 8
# Bins use an eighth of the memory of raw values, so a task can hold this many blocks of bin-only rows.
_PACKED_BLOCKS = 8
# A leaf partition flushes its subtrees once they have about this many leaves.
_LEAVES_PER_BATCH = 1 << 14
# The node limit of a shard is the broadcast node limit divided by this.
_SHARDS_PER_BROADCAST = 4
# A shard's payload budget, in bytes per row that a task may hold.
_ROUTED_ROW_BYTES = 512
_ROW_GROUPS_PER_TASK = 32

# The payload a subtree needs to score a row: bin indices or raw feature values.
BINS, VALUES = 1, 2

_SUBTREE_SCHEMA = (
    "tree int, root int, home int, luggage int, gains array<double>, feature array<int>, threshold array<double>, "
    "left array<int>, leaf array<int>, class_no array<int>, weight array<bigint>"
)


class TreeBatch(NamedTuple):
    """The crowns of a batch of ``trees`` and the partition ID of each crown leaf."""

    trees: np.ndarray
    crown: TreeArrays
    homes: np.ndarray


@dataclass(frozen=True)
class ForestModel(Model):
    """A tree ensemble that averages leaf class proportions over its trees.

    Attributes:
        cuts: The bin edges of each feature.
        crown: The ``TreeArrays`` and leaf partition IDs of all batches, concatenated. A batch starts with its roots.
        waves: The tree and node offsets of each batch, followed by the end offsets of the last.
        crown_gains: The Gini decrease within the crown, by tree and feature.
        subtrees: The ``Subtree`` arrays for each batch (``wave``) and crown leaf (``root``).
    """

    cuts: np.ndarray
    crown: np.ndarray
    waves: np.ndarray
    crown_gains: np.ndarray
    subtrees: DataFrame

    def with_probabilities(self, rows: DataFrame) -> DataFrame:
        node_count = self.subtrees.selectExpr("sum(size(left))").first()[0]
        if node_count <= self._most_nodes:
            return self._with_broadcast_subtrees(rows)
        return self._with_visited_subtrees(rows)

    def importances(self) -> np.ndarray:
        tree_gains = self.crown_gains.copy()
        gains_df = (
            self.subtrees.select("tree", posexplode("gains"))
            .groupBy("tree", "pos")
            .sum("col")
        )
        tree, feature, gain = (
            column.to_numpy() for column in gains_df.toArrow().columns
        )
        tree_gains[tree, feature] += gain
        totals = tree_gains.sum(axis=1)
        return to_proportions(
            (tree_gains[totals > 0] / totals[totals > 0, None]).sum(axis=0)
        )

    def each_wave(self) -> Iterator[TreeBatch]:
        """Yield the tree batches in order."""
        for (first_tree, first_node), (end_tree, end_node) in pairwise(self.waves):
            feature, left, partition_ids = self.crown[
                [0, 2, 3], first_node:end_node
            ].astype(np.int32)
            crown = TreeArrays(feature, self.crown[1, first_node:end_node], left)
            yield TreeBatch(np.arange(first_tree, end_tree), crown, partition_ids)

    @property
    def _most_nodes(self) -> int:
        """The node limit per scoring task. Each Python worker deserialises its own copy, even of a broadcast."""
        return (
            get_setting(self.subtrees.sparkSession, MAX_BROADCAST_NODES)
            // _SHARDS_PER_BROADCAST
        )

    def _with_broadcast_subtrees(self, rows: DataFrame) -> DataFrame:
        class_count = len(self.labels)
        table = self.subtrees.drop("gains").toArrow()
        merged_subtrees, root_offsets = Subtree.side_by_side(table)
        subtree_roots = np.full(self.crown.shape[1], -1)
        subtree_roots[
            self.waves[table["wave"].to_numpy(), 1] + table["root"].to_numpy()
        ] = root_offsets
        forest = (
            list(zip(self.each_wave(), np.split(subtree_roots, self.waves[1:-1, 1]))),
            merged_subtrees,
        )
        forest_bc = broadcast_checked(rows.sparkSession, forest, "The forest")
        scorer_cache = []

        def predict_probabilities(features: Matrix) -> np.ndarray:
            (tree_batches, subtrees), values, indices = (
                forest_bc(),
                to_dense(features).T.copy(),
                np.arange(len(features)),
            )
            if not scorer_cache:
                scorer_cache.append(subtrees.voter())
            [scorer], totals = scorer_cache, np.zeros((len(features), class_count))
            for tree_batch, batch_subtree_roots in tree_batches:
                for root in range(len(tree_batch.trees)):
                    starts = batch_subtree_roots[
                        tree_batch.crown.descend(values, indices, root)
                    ]
                    row_index, class_no, proportion = scorer(
                        values, indices[starts >= 0], starts[starts >= 0]
                    )
                    totals[row_index, class_no] += proportion
            return totals / totals.sum(axis=1, keepdims=True)

        return rows.withColumn(
            "probability", map_matrix(predict_probabilities, "features")
        )

    def _with_visited_subtrees(self, rows: DataFrame) -> DataFrame:
        spark = rows.sparkSession
        class_count = len(self.labels)
        shard_ids = self._districts()
        resolution = Resolution.of(self.cuts, self._divided_bins())
        batches_with_shards = list(
            zip(self.each_wave(), np.split(shard_ids, self.waves[1:-1, 1]))
        )
        crowns_bc = broadcast_checked(
            spark, batches_with_shards, "The top of the forest"
        )
        resolution_bc = broadcast_checked(spark, resolution, "The thresholds")
        row_bytes = len(self.cuts) + math.ceil(
            8 * resolution.divides.mean(axis=1).sum()
        )
        group_size = rows_per_batch(
            row_bytes + 4 * (class_count + int(self.waves[-1, 0]))
        )

        def route_rows(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[tuple[int, int, bytes]]:
            for group_id, packed in (
                row for batch in batches for row in zip(*batch.columns)
            ):
                ids, bins, required_values = pickle.loads(packed.as_buffer())
                values, indices = resolution_bc().restored(
                    bins, required_values
                ), np.arange(len(ids))
                for batch, node_to_shard in crowns_bc():
                    leaves = np.array(
                        [
                            batch.crown.descend(values, indices, root)
                            for root in range(len(batch.trees))
                        ]
                    )
                    payloads = pack_payloads(
                        ids,
                        bins,
                        values,
                        leaves,
                        node_to_shard[leaves],
                        resolution_bc(),
                    )
                    yield from ((group_id.as_py(), *payload) for payload in payloads)

        def merge_scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            partial_scores = (
                packed.as_buffer() for batch in batches for packed in batch["ballot"]
            )
            yield merge_partial_scores(partial_scores, group_size, class_count)

        # Materialise so that a retried task sees the same rows in each row group.
        row_groups_df = materialise(
            self._parties(rows, group_size, resolution_bc), "parties"
        )
        task_count = max(
            spark.sparkContext.defaultParallelism,
            row_groups_df.count() // _ROW_GROUPS_PER_TASK,
        )
        shard_ids_bc = broadcast_checked(spark, shard_ids, "The districts")
        node_col = expr(f"{sql_text.sql_array(self.waves[:, 1], 'int')}[wave] + root")
        shard_col = arrow_udf(
            lambda nodes: pa.array(shard_ids_bc()[nodes.to_numpy()]), "int"
        )(node_col)
        partial_scores_df = cogroup_in_chunks(
            emit_rows(
                row_groups_df, route_rows, "row_id bigint, home int, parcel binary"
            ),
            self.subtrees.drop("gains").withColumn("home", shard_col),
            ["home"],
            get_setting(spark, MAX_GROUP_ROWS) * _ROUTED_ROW_BYTES,
            lambda payloads, subtrees: score_payloads(
                payloads, subtrees, resolution_bc(), class_count
            ),
            "party bigint, ballot binary",
            octet_length("parcel"),
        )
        grouped_scores = partial_scores_df.repartition(task_count, "party").groupBy(
            "party"
        )
        probabilities_df = grouped_scores.applyInArrow(
            merge_scores, "row_id bigint, probability array<double>"
        )
        return rows.join(probabilities_df.dropDuplicates(["row_id"]), "row_id")

    def _parties(
        self,
        rows: DataFrame,
        group_size: int,
        resolution_bc: SharedBroadcast[Resolution],
    ) -> DataFrame:
        """Serialise the IDs, bins and required raw values of ``rows`` into row groups keyed by ``party``."""
        cuts_bc = broadcast_checked(rows.sparkSession, self.cuts, "The thresholds")

        def pack_row_groups(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[tuple[bytes]]:
            for table in rebatch_exact(batches, group_size):
                features = to_rows(table["features"])
                bins = to_bins(features, cuts_bc())
                required_values = to_dense(features).T[resolution_bc().needed(bins)]
                yield (
                    pickle.dumps((table["row_id"].to_numpy(), bins, required_values)),
                )

        packed_df = emit_rows(
            rows.select("row_id", "features"), pack_row_groups, "members binary"
        )
        return packed_df.select(monotonically_increasing_id().alias("party"), "members")

    def _districts(self) -> np.ndarray:
        """Return the shard ID of each crown node, or -1 if it is not the root of a subtree."""
        max_nodes = self._most_nodes
        size_table = self.subtrees.select(
            "wave", "home", "root", size("left")
        ).toArrow()
        batch_ids, partition_ids, roots, sizes = (
            column.to_numpy() for column in size_table
        )
        partition_keys, key_indices = np.unique(
            batch_ids.astype(np.int64) << 32 | partition_ids, return_inverse=True
        )
        partition_shards = []
        shard_id = -1
        shard_size = 0
        previous_batch_id = -1
        for batch_id, node_count in zip(
            partition_keys >> 32, np.bincount(key_indices, sizes)
        ):
            if batch_id != previous_batch_id or shard_size + node_count > max_nodes:
                shard_id = shard_id + 1
                shard_size = 0
                previous_batch_id = batch_id
            partition_shards.append(shard_id)
            shard_size += node_count
        shard_ids = np.full(self.crown.shape[1], -1, np.int32)
        shard_ids[self.waves[batch_ids, 1] + roots] = np.array(partition_shards)[
            key_indices
        ]
        return shard_ids

    def _divided_bins(self) -> np.ndarray:
        """Return the bins that contain a split threshold of any tree (see ``find_split_bins``)."""
        cuts_bc = broadcast_checked(
            self.subtrees.sparkSession, self.cuts, "The thresholds"
        )

        def find_bins(
            feature: np.ndarray, threshold: np.ndarray, cuts: np.ndarray
        ) -> np.ndarray:
            return find_split_bins(
                feature[feature != LEAF].astype(np.intp),
                threshold[feature != LEAF],
                cuts,
            )

        def find_bins_in_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield pa.record_batch(
                    {
                        "bin": find_bins(
                            *(c.flatten().to_numpy() for c in batch.columns), cuts_bc()
                        )
                    }
                )

        exact_df = self.subtrees.where(col("luggage") == VALUES).select(
            "feature", "threshold"
        )
        subtree_bins = (
            exact_df.mapInArrow(find_bins_in_batches, "bin bigint")
            .distinct()
            .toArrow()["bin"]
            .to_numpy()
        )
        return np.append(find_bins(*self.crown[:2], self.cuts), subtree_bins)


def fit_decision_tree(train: TrainRows, depth: int | None = 30) -> ForestModel:
    """Fit a single tree, using an exact split search over all features at every node."""
    return fit_forest(
        train, tree_count=1, tried=train.feature_count, depth=depth, exact=True
    )


def fit_random_forest(train: TrainRows, tree_count: int = 100) -> Model:
    """Fit trees on bootstrap samples, choosing each split from a random subset of the features."""
    return fit_forest(train, tree_count, bootstrap=True)


def fit_extra_trees(train: TrainRows, tree_count: int = 100) -> Model:
    """Fit trees on all rows, choosing each split from a random subset of the features."""
    return fit_forest(train, tree_count)


def fit_forest(
    train: TrainRows,
    tree_count: int,
    tried: int | None = None,
    bootstrap: bool = False,
    depth: int | None = 30,
    exact: bool = False,
) -> ForestModel:
    """Fit trees by Gini impurity with ``tried`` candidate features per node, by default ``sqrt(feature_count)``.

    If ``exact`` is set, every node searches for thresholds between its raw values. Otherwise, a node only
    does so when its rows fall in the same bin for every feature.
    """
    spark = train.rows.sparkSession
    binned = train.binned()
    row_count = train.row_count
    rows, has_values = (binned.exact_rows(), True) if exact else binned.coarse_rows()
    max_depth = sys.maxsize if depth is None else depth
    params = TreeParams(
        tried or math.isqrt(train.feature_count),
        tuple(sorted({exact, has_values})),
        max_depth,
        bootstrap,
    )

    cores = spark.sparkContext.defaultParallelism
    max_nodes = get_setting(spark, MAX_BROADCAST_NODES)
    partition_rows = min(
        max_block_rows(spark, train.feature_count),
        max(row_count * tree_count // cores, _MIN_PARTITION_ROWS),
    )
    leaf_rows = partition_rows
    if tree_count > 1 and row_count > partition_rows:
        min_leaf_rows = _NODES_PER_LEAF * row_count // max_nodes
        raw_row_count = (
            rows.where(col("features").isNotNull()).count() if has_values else 0
        )
        partition_rows *= _PACKED_BLOCKS if raw_row_count <= partition_rows else 1
        if row_count <= partition_rows and is_worth_counting(
            leaf_rows, len(train.labels)
        ):
            # The crown costs a pass per level and only serves to make nodes fit a partition. These rows already fit.
            leaf_rows = partition_rows
        else:
            leaf_rows = min(
                leaf_rows,
                max(partition_rows // _NODES_PER_HOME, _MIN_NODE_ROWS, min_leaf_rows),
            )
    batch_size = max(max_nodes // (1 + _NODES_PER_LEAF * (row_count // leaf_rows)), 1)

    gains = np.zeros((tree_count, train.feature_count))
    crowns, subtree_dfs, offsets = [], [], [(0, 0)]
    for batch_id, trees in enumerate(
        np.split(np.arange(tree_count), range(batch_size, tree_count, batch_size))
    ):
        with scratch_tables(spark, "crown") as store:
            crown, index = grow_crown(train, rows, trees, params, leaf_rows, store)
            partition_ids = _assign_leaf_partitions(crown, partition_rows)
            df = union_all(
                _build_leaf_subtrees(crown, index, partition_ids, params)
            ).withColumn("wave", lit(batch_id))
            subtree_dfs.append(materialise(df, "subtrees"))
        is_split = crown.feature != LEAF
        np.add.at(
            gains, (crown.tree[is_split], crown.feature[is_split]), crown.gain[is_split]
        )
        crowns.append(np.array([*crown.branches, partition_ids]))
        offsets.append((trees[-1] + 1, offsets[-1][1] + len(is_split)))
    return ForestModel(
        train.labels,
        binned.cuts,
        np.hstack(crowns),
        np.array(offsets),
        gains,
        union_all(subtree_dfs),
    )


def _assign_leaf_partitions(crown: Crown, partition_rows: int) -> np.ndarray:
    """Assign a partition ID to each crown leaf, placing final leaves last.

    The other leaves are grouped by majority class, since such leaves tend to share rows.
    """
    partition_ids = np.full(len(crown.left), -1, np.int32)
    active_leaves = np.flatnonzero((crown.feature == LEAF) & ~crown.is_final)
    if crown.depth.any():
        active_leaves = active_leaves[
            crown.leader[active_leaves].argsort(kind="stable")
        ]
        partition_ids[active_leaves] = (
            crown.weight[active_leaves].cumsum() - 1
        ) // partition_rows
    else:
        partition_ids[active_leaves] = active_leaves
    partition_ids[crown.is_final] = (
        partition_ids.max() + 1 + np.arange(crown.is_final.sum()) // partition_rows
    )
    return partition_ids


def _build_leaf_subtrees(
    crown: Crown, index: NodeIndex, partition_ids: np.ndarray, params: TreeParams
) -> Iterator[DataFrame]:
    """Yield the subtrees below the crown, grown per leaf partition. Final leaves only get their class weights."""
    spark = index.rows.sparkSession
    active_partitions = np.where(crown.is_final, -1, partition_ids)
    leaves_bc = broadcast_checked(
        spark,
        (index.cuts, crown.tree, crown.depth, crown.key, partition_ids),
        "The crown's leaves",
    )
    max_rows = max_block_rows(spark, len(index.cuts))
    cores = spark.sparkContext.defaultParallelism
    if not crown.depth.any():
        # Trees grown from the root all need the same rows, so co-locate several to share one copy.
        active_partitions[active_partitions >= 0] %= max(
            cores, math.ceil(len(partition_ids) / _NODES_PER_HOME)
        )

    def grow_subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cuts, trees, depths, keys, node_to_partition = leaves_bc()
        (block, indices_by_root), buffer = _load_routed_rows(batches, cuts), []
        while indices_by_root:
            root, index_chunks = indices_by_root.popitem()
            row_indices = np.concatenate(index_chunks, dtype=np.intp)
            row_indices = row_indices.repeat(
                params.weights(block.ids[row_indices], trees[root])
            )
            subtree_params = params._replace(depth=params.depth - int(depths[root]))
            subtree, gains = grow_subtree(
                block, cuts, row_indices, subtree_params, keys[root]
            )
            meta = np.int32(
                [
                    trees[root],
                    root,
                    node_to_partition[root],
                    _required_payload(subtree, cuts, subtree_params),
                ]
            )
            buffer.append((*meta, gains, *subtree))
            if (
                not indices_by_root
                or sum(len(record[-1]) for record in buffer) >= _LEAVES_PER_BATCH
            ):
                names = ["tree", "root", "home", "luggage", "gains", *Subtree._fields]
                yield pa.record_batch(
                    [pa.array(column) for column in zip(*buffer)], names
                )
                buffer = []

    def get_partition_ids(roots: pa.Array) -> pa.Array:
        return pa.array(leaves_bc()[-1][roots.to_numpy()])

    if task_count := int(active_partitions.max()) + 1:
        df = index.visits(active_partitions, params)
        # The work is compute-heavy relative to the data size, so distribute partitions evenly rather than by size.
        block_count = int(crown.weight[active_partitions >= 0].sum()) // max_rows
        task_count = min(task_count, max(cores, block_count // _PACKED_BLOCKS + 1))
        yield df.repartitionById(task_count, col("home")).groupBy("home").applyInArrow(
            grow_subtrees, _SUBTREE_SCHEMA
        )
    if crown.is_final.any():
        classes_col = sort_array(collect_list(struct("class_no", "weight"))).alias(
            "classes"
        )
        leaves_df = (
            index.class_weights(crown.is_final, params).groupBy("root").agg(classes_col)
        )
        yield leaves_df.withColumn(
            "home", arrow_udf(get_partition_ids, "int")("root")
        ).selectExpr(
            "root",
            "home",
            f"{BINS} AS luggage",
            f"array({LEAF}) AS feature",
            "array(0D) AS threshold",
            f"array({LEAF}) AS left",
            "array_repeat(0, size(classes)) AS leaf",
            "classes.class_no",
            "classes.weight",
        )


def _required_payload(subtree: Subtree, cuts: np.ndarray, params: TreeParams) -> int:
    """Return ``VALUES`` if any threshold of the subtree lies inside a bin, and ``BINS`` otherwise."""
    is_split = (subtree.feature != LEAF) & any(params.resolutions)
    needs_values = is_split.any() and len(
        find_split_bins(subtree.feature[is_split], subtree.threshold[is_split], cuts)
    )
    return VALUES if needs_values else BINS


def _load_routed_rows(
    batches: Iterator[pa.RecordBatch], cuts: np.ndarray
) -> tuple[Block, dict[int, list[np.ndarray]]]:
    """Load a leaf partition as one block plus chunks of row indices per root, without retaining the batches."""
    indices_by_root: dict[int, list[np.ndarray]] = defaultdict(list)

    def index_tables() -> Iterator[pa.Table]:
        offset = 0
        for table in coalesce_batches(
            batches, rows_per_batch(len(cuts) + _NODES_PER_HOME)
        ):
            row_indices, roots = _row_root_pairs(table)
            order = roots.argsort(kind="stable")
            for group in np.split(order, run_starts(roots[order]))[1:]:
                indices_by_root[roots[group[0]]].append(
                    (offset + row_indices[group]).astype(np.int32)
                )
            offset += len(table)
            yield table

    return Block.of_tables(index_tables(), cuts), indices_by_root


def _row_root_pairs(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    roots = table["roots"].combine_chunks()
    return pc.list_parent_indices(roots).to_numpy(), roots.flatten().to_numpy()
