"""DataFrame utilities, including the only entry points for collecting or broadcasting rows."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import broadcast, lit, posexplode, posexplode_outer
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import NumericType, StructType

from kinetrace.functions import sql_text
from kinetrace.session import (
    MAX_BROADCAST_BYTES,
    MAX_BROADCAST_ROWS,
    map_concurrently,
    get_setting,
)
from kinetrace.sources.storage import materialise
from kinetrace.study import MODALITIES, Modality


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), frames
    )


def for_each_modality(
    spark: SparkSession, build: Callable[[Modality], DataFrame]
) -> DataFrame:
    """Build one DataFrame per modality concurrently and union them with an added ``modality`` column."""
    frames = map_concurrently(spark, build, MODALITIES)
    return union_all(
        frame.select(lit(modality.name).alias("modality"), "*")
        for modality, frame in zip(MODALITIES, frames)
    )


def numeric_columns(frame: DataFrame, columns: Sequence[str]) -> list[str]:
    """Return the ``columns`` that have a numeric type, excluding booleans."""
    dtypes = {field.name: field.dataType for field in frame.schema}
    return [name for name in columns if isinstance(dtypes[name], NumericType)]


def stack(
    frame: DataFrame, keys: Sequence[str], value_exprs: Sequence[str], dtype: str
) -> DataFrame:
    """Unpivot the SQL expressions ``value_exprs`` into rows of ``keys``, position ``pos`` and value ``col``.

    Unlike ``unpivot``, this preserves the partitioning. The array is built in a separate projection because
    Spark skips code generation for an explode that reads more than 100 columns.
    """
    array_df = frame.selectExpr(
        *keys, f"{sql_text.sql_array(value_exprs, dtype)} AS _values"
    )
    explode = posexplode_outer if value_exprs else posexplode
    return array_df.select(*keys, explode("_values"))


def finite_values(
    frame: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Unpivot numeric columns into ``keys``, ``feature`` and ``value``, replacing non-finite values with null."""
    long_df = stack(frame, keys, [sql_text.quoted(name) for name in columns], "double")
    return long_df.selectExpr(
        *keys,
        f"{sql_text.sql_string_array(columns)}[pos] AS feature",
        f"{sql_text.finite_or_null('col')} AS value",
    )


def local_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame from local rows that can be read without Python workers."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def collect_bounded(frame: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a small DataFrame, such as a list of column names. Raise ``ValueError`` if it exceeds ``limit`` rows."""
    rows = frame.take(limit + 1)
    if len(rows) > limit:
        raise ValueError(f"More than {limit} {description}")
    return rows


class Lookup(NamedTuple):
    """A materialised DataFrame and whether it is small enough to broadcast."""

    rows: DataFrame
    is_small: bool

    @classmethod
    def of(cls, frame: DataFrame, name: str) -> "Lookup":
        """Materialise ``frame`` in memory if it fits the session's broadcast row and byte limits, otherwise in storage."""
        spark = frame.sparkSession
        max_rows = get_setting(spark, MAX_BROADCAST_ROWS)
        head = frame.limit(max_rows + 1).toArrow()
        if head.num_rows > max_rows or head.nbytes > get_setting(
            spark, MAX_BROADCAST_BYTES
        ):
            return cls(materialise(frame, name), is_small=False)
        return cls(spark.createDataFrame(head, frame.schema), is_small=True)

    @property
    def side(self) -> DataFrame:
        """The DataFrame to join, with a broadcast hint if small. Otherwise it is shuffled and AQE handles skewed keys."""
        return broadcast(self.rows) if self.is_small else self.rows


def materialise_lookup(frame: DataFrame, name: str) -> DataFrame:
    """Materialise one side of a join, and broadcast it only if it is small."""
    return Lookup.of(frame, name).side


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist ``frame`` for reuse across actions, and unpersist it on exit."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()
