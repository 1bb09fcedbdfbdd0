"""The top levels of a forest (the crown), split from aggregated counts at one level per pass.

This module and ``subtrees`` use the same candidate features, thresholds and tie-breaking for a node, so
the handoff point between them affects the execution plan but not the resulting trees.
"""

from collections.abc import Callable
from dataclasses import replace
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from kinetrace.models.base import TrainRows
from kinetrace.models.node_index import NodeIndex
from kinetrace.models.split_search import Nodes, SplitSearch
from kinetrace.models.subtrees import (
    LEAF,
    TreeArrays,
    TreeParams,
    child_keys,
    root_keys,
)
from kinetrace.models.value_counts import MAX_BINS
from kinetrace.operators.merging import FAN_IN

# Traversing this many levels of all trees costs about as much as materialising the row-to-node assignments.
_LEVELS_PER_INDEX = 8


class Crown(NamedTuple):
    """The ``TreeArrays`` fields for the top levels of several trees, with the roots stored first.

    Each node also records its Gini decrease, tree, depth, key, parent, weight and majority class (``leader``).
    ``is_final`` marks terminal leaves: nodes that are pure, have no valid split or are at the maximum depth.
    """

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    gain: np.ndarray
    tree: np.ndarray
    depth: np.ndarray
    key: np.ndarray
    parent: np.ndarray
    weight: np.ndarray
    leader: np.ndarray
    is_final: np.ndarray

    @classmethod
    def of_leaves(cls, tree: np.ndarray, **fields: object) -> "Crown":
        """Create one leaf node for each entry of ``tree``."""
        defaults = {
            "feature": np.int32(LEAF),
            "threshold": 0.0,
            "left": np.int32(LEAF),
            "gain": 0.0,
            "tree": tree,
        }
        return cls(
            **{
                name: np.full(len(tree), value)
                for name, value in (defaults | fields).items()
            }
        )

    @property
    def branches(self) -> TreeArrays:
        """The arrays needed to route a row to a leaf."""
        return TreeArrays(self.feature, self.threshold, self.left)

    @property
    def family(self) -> Nodes:
        """Each node's weight, parent and sibling."""
        nodes = np.arange(len(self.left))
        return Nodes(
            self.weight,
            self.parent,
            np.where(self.depth, 2 * self.left[self.parent] + 1 - nodes, nodes),
        )


def grow_crown(
    train: TrainRows,
    binned_df: DataFrame,
    trees: np.ndarray,
    params: TreeParams,
    max_leaf_rows: int,
    store: Callable[[DataFrame], DataFrame],
) -> tuple[Crown, NodeIndex]:
    """Grow ``trees`` on ``binned_df`` until every leaf is terminal or has a weight of at most ``max_leaf_rows``."""
    roots = np.arange(len(trees))
    crown = Crown.of_leaves(
        trees,
        depth=0,
        key=root_keys(trees),
        parent=roots,
        weight=train.row_count,
        leader=0,
        is_final=not params.depth,
    )
    index = NodeIndex(binned_df, train.binned().cuts, trees, crown.branches)
    prev_counts = None
    for level in range(params.depth):
        large_nodes = np.flatnonzero(
            (crown.depth == level) & (crown.weight > max_leaf_rows) & ~crown.is_final
        )
        if not len(large_nodes):
            break
        if level and level % _LEVELS_PER_INDEX == 0 and len(trees) > 1:
            index = index.saved(store)
        search = SplitSearch(
            index,
            params,
            crown.family,
            prev_counts,
            store,
            FAN_IN * MAX_BINS * len(train.labels),
        )
        splits = params.best_splits(
            search, large_nodes, crown.key[large_nodes], train.feature_count
        )
        has_split = splits[:, 0] != LEAF
        prev_counts = search.counted
        parents, splits = large_nodes[has_split], splits[has_split]
        crown.is_final[large_nodes[~has_split]] = True
        crown.feature[parents], crown.threshold[parents], crown.gain[parents] = splits[
            :, :3
        ].T
        crown.left[parents] = len(crown.left) + 2 * np.arange(len(parents))
        weight, top_class, top_weight = (
            pairs.astype(np.int64).ravel() for pairs in np.hsplit(splits[:, 3:], 3)
        )
        children = Crown.of_leaves(
            crown.tree[parents].repeat(2),
            depth=level + 1,
            key=child_keys(crown.key[parents]),
            parent=parents.repeat(2),
            weight=weight,
            leader=top_class,
            is_final=(top_weight == weight) | (level + 1 == params.depth),
        )
        crown = Crown(*map(np.append, crown, children))
        index = replace(index, branches=crown.branches)
    return crown, index
