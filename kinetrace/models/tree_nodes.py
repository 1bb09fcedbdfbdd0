"""Export a fitted decision tree as a table with one row per node, for inspecting its decision rules."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, col, inline, struct

from kinetrace.functions import sql_text
from kinetrace.models.base import label_array
from kinetrace.models.forest import ForestModel
from kinetrace.models.subtrees import LEAF, TreeArrays, Subtree
from kinetrace.session import broadcast_checked

ROOT, LEFT, RIGHT = "T", "L", "R"

_NODE_SCHEMA = "node_path string, feature_no int, threshold double, classes array<int>, weights array<bigint>"


def tree_nodes(tree: ForestModel, feature_names: Sequence[str]) -> DataFrame:
    """Return every node of a single tree with its split ``feature``, ``threshold`` and ``node_statistics``.

    The root's ``node_path`` is ``T``. A child appends ``L`` for rows at or below the threshold, and ``R`` otherwise.
    """
    spark, [wave] = tree.subtrees.sparkSession, tree.each_wave()
    top_tree_paths = _node_paths(wave.crown, np.zeros(1, int), [ROOT])
    broadcast_paths = broadcast_checked(spark, top_tree_paths, "The paths of the crown")

    def expand_subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            subtrees, roots = Subtree.side_by_side(pa.Table.from_batches([batch]))
            yield _to_node_batch(
                subtrees,
                _node_paths(
                    TreeArrays(*subtrees[:3]),
                    roots,
                    broadcast_paths()[batch["root"].to_numpy()],
                ),
            )

    empty_leaves = np.empty(0, np.int32), np.empty(0, np.int32), np.empty(0, np.int64)
    top_tree_splits = _to_node_batch(
        Subtree(*wave.crown, *empty_leaves), top_tree_paths
    ).filter(wave.crown.feature != LEAF)
    nodes = tree.subtrees.drop("gains").mapInArrow(expand_subtrees, _NODE_SCHEMA)
    nodes = nodes.union(
        spark.createDataFrame(pa.Table.from_batches([top_tree_splits]), _NODE_SCHEMA)
    )

    leaves = nodes.select("node_path", inline(arrays_zip("classes", "weights")))
    node_weights = leaves.selectExpr(
        "explode(transform(sequence(1, length(node_path)), steps -> left(node_path, steps))) AS node_path",
        f"{label_array(tree.labels)}[classes] AS label",
        "weights AS weight",
    )
    splits = nodes.where(col("feature_no") != LEAF).selectExpr(
        "node_path",
        f"{sql_text.sql_string_array(feature_names)}[feature_no] AS feature",
        "threshold",
    )
    stats = node_statistics(node_weights)
    return stats.join(splits, "node_path", "left").select(
        *splits.columns, *stats.columns[1:]
    )


def node_statistics(node_weights: DataFrame) -> DataFrame:
    """Compute ``train_rows``, the majority label (``prediction``) and its count (``correct``) per ``node_path``.

    ``node_weights`` holds the ``weight`` of each ``label`` reaching a node. Ties resolve to the lowest label.
    """
    by_label = node_weights.groupBy("node_path", "label").agg(
        F.sum("weight").alias("weight")
    )
    return by_label.groupBy("node_path").agg(
        F.sum("weight").alias("train_rows"),
        F.min(struct(-col("weight"), "label")).label.alias("prediction"),
        F.max("weight").alias("correct"),
    )


def _node_paths(
    tree: TreeArrays, roots: np.ndarray, root_paths: Sequence[str]
) -> np.ndarray:
    paths = np.empty(len(tree.left), object)
    level = roots
    paths[roots] = root_paths
    while len(level := level[tree.feature[level] != LEAF]):
        left = tree.left[level]
        paths[left], paths[left + 1] = paths[level] + LEFT, paths[level] + RIGHT
        level = np.append(left, left + 1)
    return paths


def _to_node_batch(nodes: Subtree, paths: np.ndarray) -> pa.RecordBatch:
    offsets = nodes.leaf.searchsorted(np.arange(len(paths) + 1)).astype(np.int32)
    list_columns = (
        pa.ListArray.from_arrays(offsets, values)
        for values in (nodes.class_no, nodes.weight)
    )
    columns = [
        pa.array(paths, pa.string()),
        nodes.feature,
        nodes.threshold,
        *list_columns,
    ]
    return pa.record_batch(
        columns, ["node_path", "feature_no", "threshold", "classes", "weights"]
    )
