"""Ordered windows over groups that are too large for one task.

A window partitioned by recording sends a whole recording to one task. ``slice_groups`` counts
rows first and splits every group above ``spark.kinetrace.maxGroupRows`` into consecutive slices.
The window then runs per slice, with the few overlap rows or totals it needs copied from
neighbouring slices. Slices are repartitioned across enough tasks to bound the rows per task.
For a small table with no oversized group, the plan is a plain window.
"""

import math
from collections.abc import Sequence
from contextlib import ExitStack
from dataclasses import dataclass, replace
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    asc,
    ceil,
    coalesce,
    col,
    concat,
    concat_ws,
    dense_rank,
    desc,
    explode,
    floor,
    get,
    greatest,
    lead,
    lit,
    lpad,
    octet_length,
    struct,
    substring,
    when,
    zeroifnull,
)
from pyspark.sql.types import StringType

from kinetrace.functions.sql_text import quoted
from kinetrace.operators.frames import Lookup, cached, union_all
from kinetrace.session import MAX_GROUP_ROWS, get_setting
from kinetrace.sources.storage import materialise

# A slice ID encodes the splits that produced it. Each split appends the index of the order column
# and a zero-padded part number, so IDs sort in row order. An unsplit group has an empty ID.
SLICE = "_slice"
IS_OVERLAP = "_borrowed"

_PART_DIGITS = 9
_MAX_PUSHDOWN_KEYS = 100
# Approximate limit on input cells per task, since a task sorts its slices several times.
_TASK_CELLS = 1 << 22
# A string counts as one cell, plus one per this many bytes.
_CELL_BYTES = 8
# Approximate memory cost of a bucket's summaries, in rows, regardless of the bucket's size.
_ROWS_PER_SUMMARY = 16

# Minimum number of parts per split. The first order column uses more parts, so that a recording
# is split into its buckets in one pass.
_MIN_LEADING_PARTS, _MIN_PARTS = 64, 8


@dataclass(frozen=True)
class Sliced:
    """Rows grouped by ``keys`` and ordered by ``order``, in slices of bounded size.

    Attributes:
        cut_groups: A cheap predicate matching at least the groups that were split; None if none was.
        splits_leading_values: Whether any split separates rows with the same value in the first order column.
        tasks: Number of partitions for the slices; None if the default shuffle is sufficient.
    """

    rows: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    cut_groups: Column | None = None
    splits_leading_values: bool = False
    tasks: int | None = None

    @property
    def is_cut(self) -> bool:
        """Whether any group was split. The slice ID column only exists in that case."""
        return self.cut_groups is not None

    @property
    def partition(self) -> tuple[str, ...]:
        """Columns that identify a slice."""
        return (*self.keys, SLICE) if self.is_cut else self.keys

    @property
    def cut_rows(self) -> DataFrame:
        """The rows of the groups that were split."""
        return self.rows.where(self.cut_groups & (col(SLICE) != ""))

    @property
    def shares_leading_value(self) -> Column:
        """Whether a row's value in the first order column may also occur in other slices."""
        return substring(SLICE, -_PART_DIGITS - 1, 1) > "0"

    def over(self, *extra_keys: str) -> str:
        """Return the SQL window clause for a slice, additionally partitioned by ``extra_keys``."""
        return f"PARTITION BY {', '.join((*self.partition, *extra_keys))} ORDER BY {', '.join(self.order)}"

    def with_rows(self, df: DataFrame) -> "Sliced":
        """Return the same slices backed by ``df``, which may have different columns or fewer rows."""
        return replace(self, rows=df)

    def dealt(self, df: DataFrame) -> DataFrame:
        """Repartition ``df`` by slice into ``tasks`` partitions if the default shuffle is insufficient."""
        return df.repartition(self.tasks, *self.partition) if self.tasks else df

    def with_borrowed(self, *overlap_dfs: DataFrame) -> DataFrame:
        """Co-locate each slice with its overlap rows, which are flagged by ``IS_OVERLAP``."""
        df = self.rows.withColumn(IS_OVERLAP, lit(False))
        if self.is_cut and overlap_dfs:
            overlap_df = materialise(union_all(overlap_dfs), "borrowed-rows")
            df = union_all([df, overlap_df.withColumn(IS_OVERLAP, lit(True))])
        # Spark would otherwise reuse an existing partitioning by the keys alone and undo the splits.
        return (
            df.repartition(*self.partition)
            if self.is_cut and not self.tasks
            else self.dealt(df)
        )

    def with_neighbours(self, before: int = 0, after: int = 0) -> DataFrame:
        """Extend each slice with ``before`` preceding rows and ``after`` following rows."""
        if not self.is_cut:
            return self.with_borrowed()
        df = self.dealt(
            self.cut_rows
            if before
            else self.cut_rows.select(*self.partition, *self.order)
        )
        overlaps = [
            spec
            for spec in (("_last", before, asc, desc), ("_first", after, desc, asc))
            if spec[1]
        ]
        is_edge = {
            name: dense_rank().over(
                Window.partitionBy(*self.partition).orderBy(
                    *map(rank_order, self.order)
                )
            )
            <= n
            for name, n, _, rank_order in overlaps
        }
        edges_df = materialise(
            df.withColumns(is_edge).where(" OR ".join(is_edge)).distinct(),
            "slice-edges",
        )
        return self.with_borrowed(
            *(
                self._lend(edges_df.where(name).drop(*is_edge), n, sort_order)
                for name, n, sort_order, _ in overlaps
            )
        )

    def _lend(self, edges_df: DataFrame, row_count: int, sort_order) -> DataFrame:
        """Replicate the ``row_count`` rows at one edge of each slice to the slices within ``row_count`` rows."""
        window = Window.partitionBy(*self.keys).orderBy(*map(sort_order, self.order))
        lead_slices = array(
            *(lead(SLICE, offset).over(window) for offset in range(1, row_count + 1))
        )
        target_slices = array_except(array_compact(lead_slices), array(SLICE))
        return edges_df.withColumn(SLICE, target_slices).withColumn(
            SLICE, explode(SLICE)
        )


def slice_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    coarse_lead: bool = False,
) -> Sliced:
    """Split large groups into consecutive slices of at most ``spark.kinetrace.maxGroupRows`` rows.

    Each oversized slice is split into equal ranges of its first non-constant order column and
    recounted, until all slices fit. Skew from bursts or repeated timestamps therefore only costs
    extra passes over the key and order columns.

    Args:
        df: Input in which rows with equal ``keys`` and ``order_by`` are exact duplicates. Callers
            must still handle duplicates: they are only removed here if they make a slice oversized.
        keys: Non-null columns that identify a group.
        order_by: Finite numeric columns that order a group.
        coarse_lead: Whether many rows share each value of the first order column. If so, one scan counts
            the rows per value and all splits on that column reuse those counts. Task sizing also reserves
            memory for each value's summary.
    """
    max_rows = get_setting(df.sparkSession, MAX_GROUP_ROWS)
    sliced_df = df.withColumn(SLICE, lit(""))
    axes: set[int | None] = set()
    group_filter = None
    with ExitStack() as stack:
        extents_df = _extents(sliced_df, keys, order_by)
        if coarse_lead:
            extents_df = stack.enter_context(
                cached(
                    _merge_extents(extents_df, [*keys, SLICE, order_by[0]], order_by)
                )
            )
        row_cost = col("_rows") + (_ROWS_PER_SUMMARY if coarse_lead else 0)
        row_count, string_cells = extents_df.agg(
            F.sum(row_cost), F.sum("_text_cells")
        ).first()
        tasks = estimate_sort_tasks(df, row_count or 0, string_cells or 0)
        while True:
            oversized = Lookup.of(
                _oversized_slices(extents_df, keys, order_by, max_rows),
                "crowded-slices",
            )
            if oversized.rows.isEmpty():
                break
            if group_filter is None:
                group_filter = _key_filter(oversized.rows, keys)
                extents_df = extents_df.where(group_filter)
            axes.update(
                axis for (axis,) in oversized.rows.select("_axis").distinct().collect()
            )
            if coarse_lead and any(axes):
                extents_df, coarse_lead = (
                    _extents(sliced_df.where(group_filter), keys, order_by),
                    False,
                )
            cuts_df = oversized.side.where(col("_axis").isNotNull())
            sliced_df = _apply_cuts(
                sliced_df.join(cuts_df, [*keys, SLICE], "left"), order_by
            )
            extents_df = _apply_cuts(
                extents_df.join(cuts_df, [*keys, SLICE]),
                order_by[:1] if coarse_lead else order_by,
            )
    if group_filter is None:
        return Sliced(df, tuple(keys), tuple(order_by), tasks=tasks)
    if None in axes:
        # A slice with constant order columns holds duplicates of one row, which map-side aggregation removes.
        sliced_df = sliced_df.distinct()
    return Sliced(
        sliced_df,
        tuple(keys),
        tuple(order_by),
        group_filter,
        splits_leading_values=any(axes),
        tasks=tasks,
    )


def estimate_sort_tasks(
    df: DataFrame, row_count: int, string_cells: int = 0
) -> int | None:
    """Estimate the tasks needed to sort ``row_count`` rows of ``df``; None if the default shuffle is sufficient.

    ``string_cells`` is the size of the string data, on top of one cell per row and column.

    Adaptive query execution coalesces partitions by compressed size, down to one per core, and never splits large
    partitions for a window or an aggregate. The shuffle partition count therefore does not bound task size.
    """
    spark = df.sparkSession
    total_cells = row_count * len(df.columns) + string_cells
    min_tasks = math.ceil(total_cells / _TASK_CELLS)
    cores = spark.sparkContext.defaultParallelism
    if min_tasks <= min(cores, int(spark.conf.get("spark.sql.shuffle.partitions"))):
        return None
    return cores * math.ceil(min_tasks / cores)


def _key_filter(groups_df: DataFrame, keys: Sequence[str]) -> Column:
    """Build a pushdown predicate on the keys of ``groups_df``, or match all rows if there are too many keys."""
    key_rows = groups_df.select(*keys).take(_MAX_PUSHDOWN_KEYS + 1)
    if len(key_rows) > _MAX_PUSHDOWN_KEYS:
        return lit(True)
    return reduce(
        and_, (col(key).isin(*values) for key, values in zip(keys, zip(*key_rows)))
    )


def _coordinate(name: str) -> Column:
    """Return an order column, halved so that differences cannot overflow."""
    return col(name) / 2.0


def _extents(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Map each row to a single-row extent: its size and its min and max coordinate for every order column."""
    string_cols = (
        quoted(field.name)
        for field in df.schema
        if isinstance(field.dataType, StringType)
    )
    string_cells = sum(
        (ceil(zeroifnull(octet_length(name)) / _CELL_BYTES) for name in string_cols),
        lit(0),
    )
    bounds = (
        _coordinate(name).alias(f"{end}{axis}")
        for axis, name in enumerate(order_by)
        for end in ("_low", "_high")
    )
    return df.select(
        *keys,
        SLICE,
        *order_by,
        lit(1).alias("_rows"),
        string_cells.alias("_text_cells"),
        *bounds,
    )


def _merge_extents(
    extents_df: DataFrame, group_by: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    low_cols, high_cols = (
        [f"{end}{axis}" for axis in range(len(order_by))] for end in ("_low", "_high")
    )
    return extents_df.groupBy(*group_by).agg(
        *(F.sum(name).alias(name) for name in ("_rows", "_text_cells")),
        *(F.min(name).alias(name) for name in low_cols),
        *(F.max(name).alias(name) for name in high_cols),
    )


def _oversized_slices(
    extents_df: DataFrame, keys: Sequence[str], order_by: Sequence[str], max_rows: int
) -> DataFrame:
    """Return slices above ``max_rows``, each with the order column to split on, its range and a part count."""
    ranges = []
    for axis in range(len(order_by)):
        low = col(f"_low{axis}")
        high = col(f"_high{axis}")
        axis_range = struct(
            lit(axis).alias("_axis"), low.alias("_low"), (high - low).alias("_span")
        )
        ranges.append(when(low < high, axis_range))
    min_parts = when(col("_low0") < col("_high0"), _MIN_LEADING_PARTS).otherwise(
        _MIN_PARTS
    )
    part_count = greatest(ceil(2 * col("_rows") / max_rows), min_parts)
    return (
        _merge_extents(extents_df, [*keys, SLICE], order_by)
        .where(col("_rows") > max_rows)
        .select(
            *keys, SLICE, part_count.alias("_parts"), coalesce(*ranges).alias("_cut")
        )
        .select(*keys, SLICE, "_parts", "_cut.*")
    )


def _apply_cuts(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    coordinate = get(array(*map(_coordinate, order_by)), "_axis")
    part_no = floor((coordinate - col("_low")) / col("_span") * col("_parts"))
    id_suffix = concat(
        col("_axis").cast("string"), lpad(part_no.cast("string"), _PART_DIGITS, "0")
    )
    sliced_df = df.withColumn(SLICE, concat_ws("", SLICE, id_suffix))
    return sliced_df.drop("_parts", "_axis", "_low", "_span")
