"""Cogroup data rows with the matching part of a model, salting the keys to handle skew."""

import math
from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, explode, lit, pmod, sequence, xxhash64
from pyspark.sql.types import StructType

from kinetrace.operators.frames import Lookup


def cogroup_in_chunks(
    visitors: DataFrame,
    hosts: DataFrame,
    keys: Sequence[str],
    chunk_rows: int,
    meet: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str | StructType,
    weight: Column | None = None,
) -> DataFrame:
    """For each key, apply ``meet`` to chunks of about ``chunk_rows`` rows of ``visitors`` and all matching ``hosts`` rows.

    The left side (``visitors``) is salted by ``row_id``, and the right side (``hosts``) is replicated only for hot keys.
    The right-side rows of a key must fit in one task. ``visitors`` is read twice, and ``meet`` may receive empty tables.
    The partition count scales with the number of full chunks, so task size does not grow with the input.
    If left-side rows differ in size, ``weight`` gives the number of rows that each one counts as.
    """
    weight = lit(1) if weight is None else weight
    key_sizes = Lookup.of(
        visitors.groupBy(*keys).agg(F.sum(weight).alias("count")), "chunks"
    )
    chunk_counts = key_sizes.side.select(
        *keys, ceil(col("count") / chunk_rows).alias("_chunks")
    )
    task_count = math.ceil(
        (key_sizes.rows.agg(F.sum("count")).first()[0] or 0) / chunk_rows
    )

    def group_by_salted_key(df: DataFrame, salt: Column) -> GroupedData:
        salted_df = (
            df.join(chunk_counts, list(keys)).withColumn("_chunk", salt).drop("_chunks")
        )
        if task_count > 1:
            salted_df = salted_df.repartition(
                max(task_count, df.sparkSession.sparkContext.defaultParallelism),
                *keys,
                "_chunk"
            )
        # Re-alias the columns to avoid ambiguous references when both sides derive from the same DataFrame.
        return salted_df.toDF(*salted_df.columns).groupBy(*keys, "_chunk")

    row_salt = pmod(xxhash64("row_id"), "_chunks")
    all_salts = explode(sequence(lit(0), col("_chunks") - 1))
    cogrouped = group_by_salted_key(visitors, row_salt).cogroup(
        group_by_salted_key(hosts, all_salts)
    )
    return cogrouped.applyInArrow(
        lambda left, right: meet(left.drop_columns("_chunk"), right), schema
    )
