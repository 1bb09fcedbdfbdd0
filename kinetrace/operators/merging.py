"""Merge serialised per-partition summaries by key using tree aggregation."""

import math
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Maximum number of upstream tasks whose summaries one task merges for a key.
FAN_IN = 32

_BATCH_BYTES = 4 << 20


def emit_rows(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Wrap ``mapInArrow`` for a function that yields a few tuples with large binary fields."""
    spark_schema = StructType.fromDDL(schema)
    arrow_type = pa.struct(list(to_arrow_schema(spark_schema)))

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffer_bytes = [], 0
        for row in func(batches):
            buffer.append(row)
            buffer_bytes += sum(
                len(field) if isinstance(field, bytes) else 8 for field in row
            )
            if buffer_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_struct_array(pa.array(buffer, arrow_type))
                buffer, buffer_bytes = [], 0
        yield pa.RecordBatch.from_struct_array(pa.array(buffer, arrow_type))

    return df.mapInArrow(map_batches, spark_schema)


def summarise_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[tuple[int, bytes]]],
) -> DataFrame:
    """Apply ``func`` to each partition and return its summaries as ``key`` and ``data`` columns."""
    return emit_rows(df, func, "key int, data binary")


def merge_by_key(
    summaries: DataFrame,
    key_count: int,
    merge: Callable[[int, Iterator[bytes]], Iterable[bytes]],
    finalise: Callable[[int, Iterator[bytes]], Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Stream each key's summaries through ``finalise`` and return the resulting rows.

    If there are more than ``FAN_IN`` input partitions, ``merge`` first combines their summaries in stages.
    """
    spark = summaries.sparkSession
    source_count = summaries.rdd.getNumPartitions()
    max_tasks = max(spark.sparkContext.defaultParallelism, source_count)

    def reduce_groups(
        df: DataFrame,
        group_count: int,
        reducer: Callable[..., Iterable[tuple]],
        output_schema: str,
    ) -> DataFrame:
        def reduce_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
            records = (
                row
                for batch in batches
                for row in zip(*(column.to_pylist() for column in batch.columns))
            )
            for (key, source_id), group in groupby(
                records, lambda row: (row[0], row[2])
            ):
                yield from reducer(key, source_id, (row[1] for row in group))

        task_count = min(group_count, max_tasks)
        partitioned_df = df.repartitionById(
            task_count,
            expr(f"int((key + bigint(sender) * {key_count}) % {task_count})"),
        )
        return emit_rows(
            partitioned_df.sortWithinPartitions("key", "sender"),
            reduce_partition,
            output_schema,
        )

    def merge_partials(
        key: int, source_id: int, partials: Iterator[bytes]
    ) -> Iterator[tuple]:
        return ((key, data, source_id) for data in merge(key, partials))

    df = summaries.withColumn("sender", spark_partition_id())
    while source_count > FAN_IN:
        source_count = math.ceil(source_count / FAN_IN)
        regrouped_df = df.withColumn("sender", expr(f"int(sender div {FAN_IN})"))
        df = reduce_groups(
            regrouped_df,
            key_count * source_count,
            merge_partials,
            "key int, data binary, sender int",
        )
    return reduce_groups(
        df.withColumn("sender", lit(0)),
        key_count,
        lambda key, _, partials: finalise(key, partials),
        schema,
    )
