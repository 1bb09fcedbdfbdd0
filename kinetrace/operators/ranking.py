"""Running totals and ordinal encoding for groups of any size."""

from collections.abc import Sequence
from itertools import groupby

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, spark_partition_id

from kinetrace.operators.frames import local_table, materialise_lookup
from kinetrace.session import MAX_BROADCAST_ROWS, MAX_GROUP_ROWS, get_setting
from kinetrace.sources.storage import materialise


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_column: str,
    sum_columns: Sequence[str],
    largest_group: int,
) -> DataFrame:
    """Replace ``sum_columns`` with running totals by ``keys``, ordered by ``order_column`` (unique per group).

    ``largest_group`` is an upper bound on a group's row count. If that is too large for one task,
    the rows are range-partitioned and each range is offset by the totals of the preceding ranges.
    """
    partition_keys, offsets = list(keys), dict.fromkeys(sum_columns, lit(0))
    ranged_df = df
    if largest_group > get_setting(df.sparkSession, MAX_GROUP_ROWS):
        # Range bounds are sampled, so materialise the result to keep them consistent across both uses.
        partitioned_df = df.repartitionByRange(*keys, order_column).withColumn(
            "_range", spark_partition_id()
        )
        ranged_df = materialise(partitioned_df, "ranges")
        partition_keys.append("_range")
        preceding_window = (
            Window.partitionBy(*keys)
            .orderBy("_range")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        offsets_df = ranged_df.groupBy(*partition_keys).agg(
            *(
                F.sum(F.sum(name)).over(preceding_window).alias(f"_{name}_before")
                for name in sum_columns
            )
        )
        ranged_df = ranged_df.join(
            materialise_lookup(offsets_df, "range-offsets"), partition_keys
        )
        offsets = {name: coalesce(f"_{name}_before", lit(0)) for name in sum_columns}
    running_window = (
        Window.partitionBy(*partition_keys)
        .orderBy(order_column)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    totals = {
        name: F.sum(name).over(running_window) + offsets[name] for name in sum_columns
    }
    return ranged_df.withColumns(totals).select(*df.columns)


def sorted_codes(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Build a lookup table with the 0-based code-point rank of each non-null string within ``keys``.

    Small tables are ranked on the driver and broadcast; large ones are ranked by range and materialised.
    """
    spark = df.sparkSession
    broadcast_limit = get_setting(spark, MAX_BROADCAST_ROWS)
    distinct_df = df.select(*keys, column).distinct().withColumn("code", lit(1))
    collected_rows = distinct_df.take(broadcast_limit + 1)
    if len(collected_rows) > broadcast_limit:
        materialised_df = materialise(distinct_df, "distinct-texts")
        ranked_df = running_totals(
            materialised_df, keys, column, ["code"], materialised_df.count()
        )
        return materialise(
            ranked_df.withColumn("code", (col("code") - 1).cast("int")), "codes"
        )
    encoded_rows = [
        (*row[:-1], code)
        for _, group in groupby(sorted(collected_rows), lambda row: row[: len(keys)])
        for code, row in enumerate(group)
    ]
    return broadcast(local_table(spark, encoded_rows, distinct_df.schema))
