"""A k-nearest-neighbour join between two large tables, and a classifier built on it.

Training rows are partitioned into a bounded number of Voronoi cells (Lu, Shen, Chen and Ooi, 2012).
Approximate search scans only the few cells nearest to each query. Exact search first uses the query's own cell
to bound the distance to its neighbours, then prunes cells outside that search radius before shuffling candidates.
Queries from neighbouring cells are grouped into blocks. A cell needed by many queries in a block is replicated to
that block; otherwise the queries are shuffled to the cell. Each comparison emits the top ``k`` rows, never all pairs.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    explode,
    expr,
    lit,
    row_number,
    xxhash64,
)

from kinetrace.functions import sql_text
from kinetrace.models.base import SEED, Model, TrainRows
from kinetrace.models.moments import label_moments
from kinetrace.models.shortlists import (
    MATCH_SCHEMA,
    ROUNDING_TOLERANCE,
    Shortlists,
    squared_distances,
    squared_lengths,
)
from kinetrace.operators.cogroup import cogroup_in_chunks
from kinetrace.operators.frames import materialise_lookup, union_all
from kinetrace.operators.matrices import (
    Matrix,
    to_dense,
    map_matrix,
    pack_rows,
    row_ranges,
    rows_per_batch,
    run_starts,
    to_matrix,
    to_rows,
    unpack_rows,
)
from kinetrace.session import MAX_GROUP_ROWS, broadcast_checked, get_setting
from kinetrace.sources.storage import materialise, scratch_tables

_MAX_CELLS = 4096
_KMEANS_ITERATIONS = 2
_MIN_CHUNK_ROWS = 1024
_TRIAL_ROWS = 500


@dataclass(frozen=True)
class NeighboursModel(Model):
    """Classifies by a vote of the ``k`` nearest training rows by Euclidean distance, preferring lower ids on ties.

    Attributes:
        centres: The centre of each cell, ordered so that cells with nearby indices are spatially close.
        radii: The maximum distance from each cell's centre to any of its rows.
        sizes: The number of training rows in each cell.
        shards: The number of task-sized shards in each cell.
        members: The training rows with their ``cell``, ``shard`` and distance from the centre (``radius``).
    """

    k: int
    centres: np.ndarray
    radii: np.ndarray
    sizes: np.ndarray
    shards: np.ndarray
    members: DataFrame

    def with_probabilities(self, df: DataFrame) -> DataFrame:
        votes_df = (
            self.nearest(df)
            .groupBy("row_id")
            .agg(collect_list("class_no").alias("votes"))
        )
        vote_fraction = "size(filter(votes, vote -> vote = class_no)) / size(votes)"
        probability = f"transform(sequence(0, {len(self.labels) - 1}), class_no -> {vote_fraction})"
        return df.join(
            votes_df.selectExpr("row_id", f"{probability} AS probability"), "row_id"
        )

    def nearest(self, df: DataFrame) -> DataFrame:
        """Return the exact neighbours as ``row_id``, ``place``, ``neighbour_id``, ``class_no``, ``distance``."""
        if len(self.centres) == 1:
            return self._keep_nearest(
                self._visit(df.selectExpr("row_id", "features", "array(0) AS cells"))
            )
        with scratch_tables(df.sparkSession, "neighbour-search") as store:
            queries_df = self._in_blocks(store(self._with_needed_cells(df)))
            routes_df = store(self._cells_worth_sending(queries_df))
            queries_df = queries_df.join(
                materialise_lookup(routes_df.select("block", "sent"), "sent-cells"),
                "block",
            )
            cells = arrow_udf(_pending_cells, "array<int>")("needed", "sent")
            pending_df = store(
                queries_df.select("row_id", "features", cells.alias("cells")).where(
                    "size(cells) > 0"
                )
            )
            matches_df = self._sweep(queries_df, routes_df).union(
                self._visit(pending_df)
            )
            return materialise(self._keep_nearest(matches_df), "neighbours")

    def nearest_within(self, df: DataFrame, cell_count: Column) -> DataFrame:
        """Search each row's ``cell_count`` nearest cells, adding more if they hold fewer than ``k`` rows."""
        centres = self.centres
        sizes = self.sizes
        k = int(self.k)

        def find_nearest_cells(features: pa.Array, cell_counts: pa.Array) -> pa.Array:
            order = squared_distances(to_rows(features), centres).argsort(axis=1)
            needs_more_rows = sizes[order].cumsum(axis=1) - sizes[order] < k
            return _select_cells(
                order,
                needs_more_rows
                | (np.arange(len(centres)) < cell_counts.to_numpy()[:, None]),
            )

        cells = arrow_udf(find_nearest_cells, "array<int>")("features", cell_count)
        queries_df = df.select("row_id", "features", cells.alias("cells"))
        return self._keep_nearest(
            self._visit(materialise(queries_df, "neighbour-visits"))
        )

    def cells_for_recall(self, df: DataFrame, recall: float) -> int:
        """Estimate how many nearest cells must be searched to reach the target ``recall``.

        Runs an exact search for a small sample of ``df``, in one pass over the training rows.
        """
        k = int(self.k)
        sample = _sample_rows(df, _TRIAL_ROWS).sort_by("row_id")
        if not sample.num_rows:
            return 1

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            top_k = Shortlists(sample, k)
            for batch in batches:
                top_k.meet(pa.Table.from_batches([batch]))
            yield from top_k.matches().to_batches()

        neighbours = self._keep_nearest(
            self.members.mapInArrow(search_partition, MATCH_SCHEMA)
        ).toArrow()
        order = squared_distances(to_matrix(sample["features"]), self.centres).argsort(
            axis=1
        )
        cell_ranks = order.argsort(axis=1)[
            np.searchsorted(sample["row_id"], neighbours["row_id"]), neighbours["cell"]
        ]
        return int(np.quantile(cell_ranks, recall, method="higher")) + 1

    def _with_needed_cells(self, df: DataFrame) -> DataFrame:
        """Add each query's ``cell``, search radius (``reach``) and bitmask of candidate cells (``needed``)."""
        spark, k = df.sparkSession, int(self.k)
        get_broadcast = broadcast_checked(
            spark, (self.centres, self.radii, self.sizes > 0), "The centres"
        )
        first_shard_df = self.members.where("shard = 0")
        sizes = dict(first_shard_df.groupBy("cell").count().collect())
        eligible = sorted(cell for cell, size in sizes.items() if size >= k) or [0]
        cell = expr(sql_text.sql_array(eligible))[
            _nearest_centre(spark, self.centres[eligible])[0].cast("int")
        ]
        queries_df = df.select("row_id", "features", cell.alias("cell"))

        def add_search_bounds(queries: pa.Table, members: pa.Table) -> pa.Table:
            vectors = to_rows(queries["features"])
            search_radii = Shortlists(queries, k).meet(members).reach
            chunks = row_ranges(len(queries), rows_per_batch(len(get_broadcast()[0])))
            masks = [
                pack_rows(
                    np.packbits(
                        _candidate_cell_mask(
                            vectors[chunk], search_radii[chunk], *get_broadcast()
                        ),
                        axis=1,
                    )
                )
                for chunk in chunks
            ]
            queries = queries.append_column("reach", pa.array(search_radii))
            return queries.append_column("needed", pa.chunked_array(masks, pa.binary()))

        schema = queries_df.withColumns(
            {"reach": lit(0.0), "needed": lit(b"")}
        ).schema.toNullable()
        chunk_rows = min(get_setting(spark, MAX_GROUP_ROWS), self._chunk_rows())
        return cogroup_in_chunks(
            queries_df, first_shard_df, ["cell"], chunk_rows, add_search_bounds, schema
        )

    def _in_blocks(self, queries_df: DataFrame) -> DataFrame:
        """Assign queries to evenly sized ``block``s in cell order. A cell with many queries spans several blocks."""
        spark = queries_df.sparkSession
        counts = np.zeros(len(self.centres), np.int64)
        for cell, count in queries_df.groupBy("cell").count().collect():
            counts[cell] = count
        rows_per_core = max(
            counts.sum() // spark.sparkContext.defaultParallelism + 1, _MIN_CHUNK_ROWS
        )
        offsets, sizes = (
            sql_text.sql_array(values, "bigint")
            for values in (counts.cumsum() - counts, counts)
        )
        position = f"{offsets}[cell] + pmod(xxhash64(row_id), {sizes}[cell])"
        block = expr(
            f"int(({position}) div {min(get_setting(spark, MAX_GROUP_ROWS), rows_per_core)})"
        )
        return queries_df.withColumn("block", block).drop("cell")

    def _cells_worth_sending(self, queries_df: DataFrame) -> DataFrame:
        """Per ``block``, pick the ``cells`` cheaper to shuffle than their queries, also as the bitmask ``sent``."""
        sizes, shards = self.sizes, self.shards

        def plan_replication(block: pa.Table) -> pa.Table:
            masks = unpack_rows(block["needed"], np.uint8)
            chunks = row_ranges(len(block), rows_per_batch(len(sizes)))
            query_counts = sum(
                np.unpackbits(masks[chunk], axis=1, count=len(sizes)).sum(axis=0)
                for chunk in chunks
            )
            is_sent = (query_counts * shards > sizes)[None]
            cells = _select_cells(np.arange(len(sizes))[None], is_sent)
            return pa.table(
                {
                    "block": block["block"][:1],
                    "cells": cells,
                    "sent": pack_rows(np.packbits(is_sent, 1)),
                }
            )

        blocks = queries_df.select("block", "needed").groupBy("block")
        return blocks.applyInArrow(
            plan_replication, "block int, cells array<int>, sent binary"
        )

    def _sweep(self, queries_df: DataFrame, routes_df: DataFrame) -> DataFrame:
        """Buffer each block's queries, which sort first as cell -1, then stream and search its replicated cells."""
        k = int(self.k)
        by_cell = routes_df.select("block", explode("cells").alias("cell")).groupBy(
            "cell"
        )
        targets_df = materialise_lookup(
            by_cell.agg(collect_list("block").alias("block")), "receiving-blocks"
        )
        train_df = (
            self.members.drop("shard", "radius")
            .join(targets_df, "cell")
            .withColumn("block", explode("block"))
        )
        tagged_queries_df = queries_df.selectExpr(
            "block", "-1 AS cell", "row_id", "features", "reach", "needed"
        )

        def search_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for _, runs in groupby(_runs_by_cell(batches), lambda run: run[0]):
                query_runs, top_k = [], None
                for _, cell, run in runs:
                    if cell < 0:
                        query_runs.append(run)
                        continue
                    if top_k is None:
                        queries = pa.concat_tables(query_runs)
                        top_k = Shortlists(queries, k)
                        masks = unpack_rows(queries["needed"], np.uint8)
                    top_k.meet(
                        run, np.flatnonzero(masks[:, cell >> 3] & 128 >> (cell & 7))
                    )
                if top_k is not None:
                    yield from top_k.matches().to_batches()

        blocks_df = union_all([tagged_queries_df, train_df]).repartitionById(
            max(routes_df.count(), 1), col("block")
        )
        return blocks_df.sortWithinPartitions("block", "cell").mapInArrow(
            search_blocks, MATCH_SCHEMA
        )

    def _visit(self, queries_df: DataFrame) -> DataFrame:
        """Return each query's top ``k`` matches in every shard of its ``cells``."""
        k = int(self.k)
        exploded_df = queries_df.selectExpr(
            "row_id", "features", "explode(cells) AS cell"
        ).selectExpr(
            "*",
            f"explode(sequence(0, {sql_text.sql_array(self.shards)}[cell] - 1)) AS shard",
        )
        return cogroup_in_chunks(
            exploded_df,
            self.members,
            ["cell", "shard"],
            self._chunk_rows(),
            lambda queries, members: Shortlists(queries, k).meet(members).matches(),
            MATCH_SCHEMA,
        )

    def _chunk_rows(self) -> int:
        """Size query chunks to match a shard, so that fewer training rows than query rows are replicated."""
        task_count = max(
            self.shards.sum(), self.members.sparkSession.sparkContext.defaultParallelism
        )
        return max(_MIN_CHUNK_ROWS, int(self.sizes.sum() // task_count))

    def _keep_nearest(self, matches_df: DataFrame) -> DataFrame:
        rank = row_number().over(
            Window.partitionBy("row_id").orderBy("distance", "neighbour_id")
        )
        return matches_df.withColumn("place", rank).where(col("place") <= int(self.k))


def fit_nearest_neighbours(
    train: TrainRows, k: int = 5, cell_rows: int = 8192
) -> NeighboursModel:
    """Partition the training rows into cells of about ``cell_rows`` rows and store them."""
    # Cap duplicate vectors at k copies: only the k lowest ids can ever be neighbours.
    duplicate_rank = row_number().over(Window.partitionBy("features").orderBy("row_id"))
    df = train.rows.withColumn("copy_no", duplicate_rank).where(col("copy_no") <= k)
    max_cells = min(_MAX_CELLS, rows_per_batch(train.feature_count))
    centres = _sort_spatially(
        _fit_centres(train, min(math.ceil(train.row_count / cell_rows), max_cells))
    )
    members_df = materialise(
        df.withColumn("home", _nearest_centre(df.sparkSession, centres)).selectExpr(
            "row_id AS neighbour_id",
            "class_no",
            "features",
            "int(home[0]) AS cell",
            "home[1] AS radius",
        ),
        "neighbour-cells",
    )
    sizes = np.zeros(len(centres), dtype=np.int64)
    radii = np.zeros(len(centres))
    for cell, size, radius in (
        members_df.groupBy("cell").agg(F.count("*"), F.max("radius")).collect()
    ):
        sizes[cell], radii[cell] = size, radius
    shards = np.maximum(-(-sizes // get_setting(df.sparkSession, MAX_GROUP_ROWS)), 1)
    shard_expr = f"int(pmod(xxhash64(neighbour_id), {sql_text.sql_array(shards)}[cell])) AS shard"
    return NeighboursModel(
        train.labels,
        k,
        centres,
        radii,
        sizes,
        shards,
        members_df.selectExpr("*", shard_expr),
    )


def _sample_rows(df: DataFrame, count: int) -> pa.Table:
    shuffled_df = df.select("row_id", "features").orderBy(xxhash64("row_id", lit(SEED)))
    return shuffled_df.limit(count).toArrow()


def _fit_centres(train: TrainRows, count: int) -> np.ndarray:
    """Run a few k-means iterations from pseudo-random rows. The search is exact for any choice of centres."""
    if count == 1:
        return (train.moments.priors @ train.moments.means)[None]
    centres = np.unique(to_matrix(_sample_rows(train.rows, count)["features"]), axis=0)
    for _ in range(_KMEANS_ITERATIONS):
        assigned_df = train.rows.withColumn(
            "cell", _nearest_centre(train.rows.sparkSession, centres)[0].cast("int")
        )
        centres = label_moments(assigned_df, "cell").means
    return centres


def _sort_spatially(centres: np.ndarray) -> np.ndarray:
    """Sort centres in k-d tree leaf order, so that consecutive centres are spatially close."""
    if len(centres) < 3:
        return centres
    halves = np.array_split(
        centres[centres[:, centres.var(axis=0).argmax()].argsort()], 2
    )
    return np.vstack([_sort_spatially(half) for half in halves])


def _nearest_centre(spark: SparkSession, centres: np.ndarray) -> Column:
    """Return an ``[index, distance]`` pair for the centre nearest to ``features``."""
    get_centres = broadcast_checked(spark, centres, "The centres")

    def assign_cells(vectors: Matrix) -> np.ndarray:
        chunks = row_ranges(len(vectors), rows_per_batch(len(get_centres())))
        cells = np.concatenate(
            [
                squared_distances(vectors[chunk], get_centres()).argmin(axis=1)
                for chunk in chunks
            ]
        )
        return np.column_stack(
            [cells, np.linalg.norm(to_dense(vectors) - get_centres()[cells], axis=1)]
        )

    return map_matrix(assign_cells, "features")


def _candidate_cell_mask(
    vectors: Matrix,
    search_radii: np.ndarray,
    centres: np.ndarray,
    radii: np.ndarray,
    is_non_empty: np.ndarray,
) -> np.ndarray:
    """Return a mask of the cells that may contain a row within each vector's search radius.

    A cell's rows lie within its radius, and on its side of the hyperplane midway between its centre and any other.
    """
    sq_dists = squared_distances(vectors, centres)
    search_radii = search_radii[:, None]
    tolerance = (
        16
        * ROUNDING_TOLERANCE
        * (squared_lengths(vectors) + squared_lengths(centres).max() + radii.max() ** 2)
    )
    nearest_cells, inverse = np.unique(sq_dists.argmin(axis=1), return_inverse=True)
    centre_dists = np.sqrt(
        squared_distances(centres[nearest_cells], centres)[inverse] + tolerance
    )
    crosses_plane = (
        sq_dists - sq_dists.min(axis=1, keepdims=True)
        <= 2 * search_radii * centre_dists + tolerance
    )
    return (
        is_non_empty
        & crosses_plane
        & (sq_dists <= np.square(search_radii + radii) + tolerance)
    )


def _pending_cells(needed: pa.Array, sent: pa.Array) -> pa.Array:
    is_pending = np.unpackbits(
        unpack_rows(needed, np.uint8) & ~unpack_rows(sent, np.uint8), axis=1
    ).view(bool)
    return _select_cells(
        np.broadcast_to(np.arange(is_pending.shape[1]), is_pending.shape), is_pending
    )


def _select_cells(cells: np.ndarray, is_selected: np.ndarray) -> pa.Array:
    offsets = np.append(0, is_selected.sum(axis=1).cumsum()).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, cells[is_selected].astype(np.int32))


def _runs_by_cell(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, int, pa.Table]]:
    """Split sorted batches into runs of rows with the same block and cell."""
    for batch in batches:
        blocks = batch["block"].to_numpy().astype(np.int64)
        cells = batch["cell"].to_numpy()
        starts = run_starts((blocks << 32) + cells).tolist()
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            yield int(blocks[start]), int(cells[start]), pa.Table.from_batches(
                [batch[start:end]]
            )
