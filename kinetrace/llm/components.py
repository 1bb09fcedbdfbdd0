"""Distributed connected components over an edge list, without collecting any component on one machine."""

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from kinetrace.llm.scratch import materialise
from kinetrace.operators.skew import salted_join
from kinetrace.session import MAX_GROUP_ROWS, get_setting

_BATCHES_PER_CONTRACTION = 50


def connected_components(df: DataFrame) -> DataFrame:
    """Map each non-root ``node`` in the edge list to its ``root``, the smallest node in its component.

    ``df`` has two id columns and is scanned twice. Edges are first contracted within each partition.
    Components that span partitions are resolved by alternating large-star and small-star steps (Kiveris
    et al., 2014). The number of steps is logarithmic in the component size, and each is materialised.
    """
    input_edges = df.toDF("one", "other").where("one != other")
    # Larger partitions contract more edges locally, so fewer iterations are needed.
    num_partitions = (
        input_edges.count() // get_setting(df.sparkSession, MAX_GROUP_ROWS) + 1
    )

    def contract_partitions(
        edges_df: DataFrame, node: Column, root: Column
    ) -> DataFrame:
        coalesced_df = (
            edges_df.select(node.alias("node"), root.alias("root"))
            .distinct()
            .coalesce(num_partitions)
        )
        return materialise(
            coalesced_df.mapInArrow(_contract_edges, "node bigint, root bigint"),
            "components",
        )

    edges = contract_partitions(
        input_edges, greatest("one", "other"), least("one", "other")
    )
    while not _is_star_forest(edges):
        root_neighbours_df = _find_min_neighbours(edges).withColumnRenamed(
            "node", "root"
        )
        large_star_df = salted_join(edges, root_neighbours_df, ["root"], "node", "left")
        edges = contract_partitions(
            large_star_df, col("node"), coalesce("smallest", "root")
        )
        small_star_df = salted_join(
            edges, _find_min_neighbours(edges), ["node"], "root"
        )
        relinked_node = when(col("root") == col("smallest"), col("node")).otherwise(
            col("root")
        )
        edges = contract_partitions(small_star_df, relinked_node, col("smallest"))
    return edges


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("smallest"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every non-root node appears in exactly one edge."""
    endpoints_df = edges.select(posexplode(array("node", "root")).alias("side", "id"))
    degrees_df = endpoints_df.groupBy("id").agg(
        F.min("side").alias("side"), count("*").alias("uses")
    )
    return degrees_df.where("side = 0 AND uses > 1").count() == 0


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract edges into star graphs with the same connectivity, a bounded number of batches at a time."""
    for batch_group in batched(batches, _BATCHES_PER_CONTRACTION):
        table = pa.Table.from_batches(batch_group)
        nodes, endpoints = np.unique(
            [table["node"].to_numpy(), table["root"].to_numpy()], return_inverse=True
        )
        parent = np.arange(len(nodes))
        while (parent[endpoints[0]] != parent[endpoints[1]]).any():
            roots = parent[endpoints]
            np.minimum.at(parent, roots.max(axis=0), roots.min(axis=0))
            while (parent[parent] != parent).any():
                parent = parent[parent]
        is_non_root = nodes[parent] != nodes
        yield pa.record_batch(
            {"node": nodes[is_non_root], "root": nodes[parent][is_non_root]}
        )
