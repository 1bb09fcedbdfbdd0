"""Column profiling for wide tables, and data quality reports derived from the profiles.

Several tables can be profiled in one pass: ``keys`` are the columns that identify each row's
source table.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    expr,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    least,
    lit,
    row_number,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegralType, NumericType

from kinetrace.functions import sql_text
from kinetrace.functions.statistics import rounded_percent
from kinetrace.operators.frames import stack, union_all

# 2 ** 13 HyperLogLog registers keep the standard error of a distinct count near 1%.
_SKETCH_BITS = 13


def profile_columns(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    estimate_distinct: bool = False,
) -> DataFrame:
    """Return one profile row per table and ``column_name``, treating non-finite numbers as null.

    Reports ``row_count``, ``value_count``, ``min_value`` and ``max_value`` (null for strings), and
    whether the column ``varies``. Comparing min and max avoids a distinct count per column.
    """
    profiles = []
    for sql_type, names in _columns_by_type(df, columns).items():
        min_value, max_value = F.min("col"), F.max("col")
        aggs = [
            count("*").alias("row_count"),
            count("col").alias("value_count"),
            *(
                (lit(None) if sql_type == "string" else bound)
                .cast("double")
                .alias(name)
                for name, bound in (("min_value", min_value), ("max_value", max_value))
            ),
            coalesce(min_value < max_value, lit(False)).alias("varies"),
        ]
        if estimate_distinct:
            aggs.append(
                _distinct_estimate(min_value < max_value).alias("distinct_estimate")
            )
        unpivoted_df = stack(
            df,
            keys,
            [f"CAST({sql_text.quoted(name)} AS {sql_type})" for name in names],
            sql_type,
        )
        if sql_type == "double":
            unpivoted_df = unpivoted_df.withColumn(
                "col", expr(sql_text.finite_or_null("col"))
            )
        profiles.append(
            unpivoted_df.groupBy(*keys, "pos")
            .agg(*aggs)
            .withColumn("pos", expr(f"{sql_text.sql_string_array(names)}[pos]"))
            .withColumnRenamed("pos", "column_name")
        )
    return union_all(profiles)


def is_constant() -> Column:
    """Return a predicate for profiled columns with exactly one distinct value. All-null columns do not match."""
    return (col("value_count") > 0) & ~col("varies")


def constant_columns(profile: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the constant columns, with their distinct count (1) as a percentage of the row count."""
    variability = (100 / col("row_count")).alias("variability_pct")
    return profile.where(is_constant()).select(
        *keys, "column_name", "row_count", variability
    )


def incomplete_columns(profile: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the columns that contain nulls, ranked by descending null count."""
    rank_window = Window.partitionBy(*keys).orderBy(
        desc("missing_count"), "column_name"
    )
    return (
        profile.withColumn("missing_count", col("row_count") - col("value_count"))
        .where(col("missing_count") > 0)
        .select(
            *keys,
            "column_name",
            "missing_count",
            (col("missing_count") / col("row_count")).alias("missing_ratio"),
            rounded_percent("missing_count", "row_count").alias("missing_pct"),
            row_number().over(rank_window).alias("place"),
        )
    )


def _columns_by_type(df: DataFrame, columns: Sequence[str]) -> dict[str, list[str]]:
    """Group ``columns`` by the widest SQL type that represents their values exactly."""
    types = {field.name: field.dataType for field in df.schema}
    groups: dict[str, list[str]] = {}
    for name in columns:
        sql_type = "double" if isinstance(types[name], NumericType) else "string"
        groups.setdefault(
            "bigint" if isinstance(types[name], IntegralType) else sql_type, []
        ).append(name)
    return groups or {"double": []}


def _distinct_estimate(varies: Column) -> Column:
    """Estimate the distinct count with HyperLogLog, clamped to the exact bounds. -0.0 hashes the same as 0.0."""
    hashed = when(col("col").isNotNull(), xxhash64("col"))
    estimate = hll_sketch_estimate(hll_sketch_agg(hashed, _SKETCH_BITS))
    return least(when(varies, greatest(estimate, lit(2))).otherwise(1), count("col"))
