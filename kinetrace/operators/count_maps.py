"""Treat the entries of a ``NAME_counts`` map column as features named ``NAME_count_SLUG``.

The counts stay sparse through cleaning and vector assembly, and give the same results as one column per slug.
"""

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_repeat,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    explode,
    expr,
    lit,
    map_keys,
    map_values,
    size,
    transform,
    when,
)

from kinetrace.functions.sql_text import quoted, sql_string_array
from kinetrace.operators.matrices import SparseRows, to_matrix
from kinetrace.operators.summaries import count_column
from kinetrace.session import broadcast_checked


def count_maps(df: DataFrame) -> dict[str, str]:
    """Return the feature name prefix of each count map column, keyed by column name."""
    map_columns = (
        name
        for name, dtype in df.dtypes
        if dtype.startswith("map") and name.endswith("_counts")
    )
    return {
        name: count_column(name.removesuffix("_counts"), "") for name in map_columns
    }


def mapped_features(
    df: DataFrame, features: Sequence[str]
) -> dict[str, tuple[str, str]]:
    """Return the map column and slug of each feature that ``df`` stores as a map entry rather than a column."""
    columns = set(df.columns)
    map_prefixes = sorted(count_maps(df).items(), key=lambda item: len(item[1]))
    return {
        name: (column, name.removeprefix(prefix))
        for column, prefix in map_prefixes
        for name in features
        if name.startswith(prefix) and name not in columns
    }


def profile_counts(df: DataFrame, key: str, column: str) -> DataFrame:
    """Compute the ``profile_columns`` statistics for every slug in the map ``column``. Missing slugs count as 0."""
    entries = df.select(key, explode(quoted(column)).alias("_slug", "_times"))
    slug_stats = entries.groupBy(key, "_slug").agg(
        count("*").alias("_rows"),
        F.min("_times").alias("_least"),
        F.max("_times").alias("_most"),
    )
    min_count = when(col("_rows") == col("count"), col("_least")).otherwise(0)
    return slug_stats.join(broadcast(df.groupBy(key).count()), key).select(
        key,
        concat(lit(count_maps(df)[column]), "_slug").alias("column_name"),
        col("count").alias("row_count"),
        col("count").alias("value_count"),
        min_count.cast("double").alias("min_value"),
        col("_most").cast("double").alias("max_value"),
        (min_count < col("_most")).alias("varies"),
    )


def scale_counts(
    spark: SparkSession,
    key: str,
    column: str,
    ranges: Mapping[str, Mapping[str, tuple[float, float]]],
) -> Column:
    """Min-max scale the map ``column`` using each slug's range for the row's ``key``. Slugs without a range are dropped."""
    range_arrays = {
        scope: (pa.array(list(slug_ranges)), np.array(list(slug_ranges.values())).T)
        for scope, slug_ranges in ranges.items()
    }
    broadcast_ranges = broadcast_checked(
        spark, range_arrays, "The ranges of the counts"
    )

    def scale(scopes: pa.Array, slugs: pa.Array, counts: pa.Array) -> pa.Array:
        row_indices = pc.list_parent_indices(slugs).to_numpy()
        flat_slugs = slugs.flatten()
        values = counts.flatten()
        values = values.fill_null(0).to_numpy()
        scaled = np.full(len(row_indices), np.nan)
        for scope, (vocabulary, (low, high)) in broadcast_ranges().items():
            slug_indices = _slug_indices(flat_slugs, vocabulary)
            is_match = (scopes.to_numpy(zero_copy_only=False) == scope)[row_indices] & (
                slug_indices >= 0
            )
            scaled[is_match] = (values[is_match] - low[slug_indices[is_match]]) / (
                high - low
            )[slug_indices[is_match]]
        is_valid = ~np.isnan(scaled)
        offsets = (
            row_indices[is_valid]
            .searchsorted(np.arange(len(scopes) + 1))
            .astype(np.int32)
        )
        return pa.MapArray.from_arrays(
            offsets, flat_slugs.filter(is_valid), pa.array(scaled[is_valid])
        )

    # A missing slug scales to a non-zero value only if its minimum is above 0, so only those need explicit entries.
    required_slugs = expr(sql_string_array([]))
    for scope, slug_ranges in ranges.items():
        nonzero_min_slugs = expr(
            sql_string_array(slug for slug, (low, _) in slug_ranges.items() if low)
        )
        required_slugs = when(col(key) == scope, nonzero_min_slugs).otherwise(
            required_slugs
        )
    present_slugs, counts = _map_keys_and_values(col(quoted(column)))
    missing_slugs = array_except(required_slugs, present_slugs)
    zeros = array_repeat(lit(0), size(missing_slugs))
    return arrow_udf(scale, "map<string, double>")(
        key, concat(present_slugs, missing_slugs), concat(counts, zeros)
    )


def insert_counts(
    df: DataFrame, features: Sequence[str], map_features: Mapping[str, tuple[str, str]]
) -> DataFrame:
    """Assemble the ``features`` array column and the ``map_features`` in the ``_maps`` struct into one sparse vector."""
    map_columns = df.schema["_maps"].dataType.names
    feature_count = len(features)
    is_map_feature = np.array([name in map_features for name in features])
    prefixed_slugs = pa.array(
        [
            f"{map_columns.index(map_features[name][0])}:{map_features[name][1]}"
            for name in features
            if name in map_features
        ]
    )
    broadcast_layout = broadcast_checked(
        df.sparkSession, (prefixed_slugs, is_map_feature), "The positions of the counts"
    )

    def assemble_vectors(
        dense_features: pa.Array, slugs: pa.Array, counts: pa.Array
    ) -> pa.Array:
        (vocabulary, is_count), matrix = broadcast_layout(), to_matrix(dense_features)
        (rows, columns), slug_indices = matrix.nonzero(), _slug_indices(
            slugs.flatten(), vocabulary
        )
        return SparseRows.of_entries(
            np.append(
                rows, pc.list_parent_indices(slugs).to_numpy()[slug_indices >= 0]
            ),
            np.append(
                np.flatnonzero(~is_count)[columns],
                np.flatnonzero(is_count)[slug_indices[slug_indices >= 0]],
            ),
            np.append(
                matrix[rows, columns],
                counts.flatten().fill_null(0).to_numpy()[slug_indices >= 0],
            ),
            (len(dense_features), feature_count),
        ).to_vectors()

    def prefix_slugs(slugs: Column, map_index: int) -> Column:
        return transform(slugs, lambda slug: concat(lit(f"{map_index}:"), slug))

    slugs, counts = zip(
        *(_map_keys_and_values(col("_maps")[name]) for name in map_columns)
    )
    slugs_and_counts = concat(
        *map(prefix_slugs, slugs, range(len(map_columns)))
    ), concat(*counts)
    return df.withColumn(
        "features",
        arrow_udf(assemble_vectors, VectorUDT())("features", *slugs_and_counts),
    ).drop("_maps")


def _map_keys_and_values(counts: Column) -> tuple[Column, Column]:
    return coalesce(map_keys(counts), array()), coalesce(map_values(counts), array())


def _slug_indices(slugs: pa.Array, vocabulary: pa.Array) -> np.ndarray:
    return pc.index_in(slugs, vocabulary).fill_null(-1).to_numpy()
