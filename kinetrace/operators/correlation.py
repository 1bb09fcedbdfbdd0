"""Pairwise Pearson correlation of columns, using the rows where both values are finite.

Spark's ``corr`` would need one aggregate per pair, and MLlib's correlation matrix cannot skip nulls. Instead, each
task computes the moments of all pairs with matrix products, and Spark merges the partial aggregates.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, try_divide

from kinetrace.functions import sql_text
from kinetrace.operators.matrices import to_matrix

# Matrices whose entry [a, b] is a statistic of column a over the rows where column b is also finite.
_PER_COLUMN_MOMENTS = ("mean", "squares", "low", "high")
Moments = dict[str, np.ndarray]


def pairwise_correlations(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Compute ``pair_count`` and ``correlation`` for each pair of ``columns``, grouped by the string column ``key``.

    Only rows where both values are finite count. The correlation is null unless both columns vary over those rows.
    """
    names = sorted(columns)
    values_sql = sql_text.sql_array(map(sql_text.quoted, names), "double")
    moment_fields = ", ".join(
        f"{moment}_{side} double" for moment in _PER_COLUMN_MOMENTS for side in "ab"
    )
    partials = df.selectExpr(key, values_sql).mapInArrow(
        _task_moments,
        f"key string, a bigint, b bigint, n double, products double, {moment_fields}",
    )

    pair_window = Window.partitionBy("key", "a", "b")
    n = col("n")
    offsets = {
        f"offset_{side}": col(f"mean_{side}")
        - try_divide(
            F.sum(n * col(f"mean_{side}")).over(pair_window), F.sum(n).over(pair_window)
        )
        for side in "ab"
    }
    names_sql = sql_text.sql_string_array(names)
    return (
        partials.withColumns(offsets)
        .groupBy("key", "a", "b")
        .agg(
            F.sum(n).cast("bigint").alias("pair_count"),
            expr("sum(products + n * offset_a * offset_b) AS products"),
            expr("sqrt(sum(squares_a + n * offset_a * offset_a)) AS spread_a"),
            expr("sqrt(sum(squares_b + n * offset_b * offset_b)) AS spread_b"),
            expr("min(low_a) < max(high_a) AND min(low_b) < max(high_b) AS both_vary"),
        )
        .selectExpr(
            f"key AS {key}",
            f"{names_sql}[a] AS feature_a",
            f"{names_sql}[b] AS feature_b",
            "pair_count",
            "IF(both_vary, try_divide(products, spread_a * spread_b), NULL) AS correlation",
        )
    )


def _task_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    moments_by_key: dict[str, Moments] = {}
    for batch in batches:
        keys = batch.column(0).dictionary_encode()
        matrix = to_matrix(batch.column(1))
        for code, key in enumerate(keys.dictionary.to_pylist()):
            moments = _moments(matrix[keys.indices.to_numpy() == code])
            moments_by_key[key] = (
                _merge_moments(moments_by_key[key], moments)
                if key in moments_by_key
                else moments
            )
    for key, moments in moments_by_key.items():
        a, b = np.triu_indices(len(moments["n"]), 1)
        columns = {"key": pa.repeat(key, len(a)), "a": a, "b": b}
        columns.update({name: moments[name][a, b] for name in ("n", "products")})
        for name in _PER_COLUMN_MOMENTS:
            columns.update(
                {f"{name}_a": moments[name][a, b], f"{name}_b": moments[name][b, a]}
            )
        yield pa.record_batch(columns)


def _moments(matrix: np.ndarray) -> Moments:
    is_finite = np.isfinite(matrix)
    values = np.where(is_finite, matrix, np.nan)
    # Centre on the median to avoid catastrophic cancellation in the sums of squares, even with large offsets or outliers.
    median = np.sort(values, axis=0)[
        is_finite.sum(axis=0) // 2, np.arange(matrix.shape[1])
    ]
    centred = np.where(is_finite, values - median, 0.0)
    mask = is_finite.astype(float)
    n, sums = mask.T @ mask, centred.T @ mask
    centred_mean = sums / np.maximum(n, 1)

    low, high = np.empty_like(n), np.empty_like(n)
    min_max_cache: dict[bytes, tuple[np.ndarray, np.ndarray]] = {}
    for column, row_mask in enumerate(is_finite.T):
        cache_key = row_mask.tobytes()
        if cache_key not in min_max_cache:
            block = values[row_mask]
            min_max_cache[cache_key] = (
                np.fmin.reduce(block, axis=0, initial=np.inf),
                np.fmax.reduce(block, axis=0, initial=-np.inf),
            )
        low[:, column], high[:, column] = min_max_cache[cache_key]
    return {
        "n": n,
        "mean": np.nan_to_num(median)[:, None] + centred_mean,
        "squares": np.maximum((centred * centred).T @ mask - sums * centred_mean, 0),
        "products": centred.T @ centred - sums * centred_mean.T,
        "low": low,
        "high": high,
    }


def _merge_moments(left: Moments, right: Moments) -> Moments:
    n = left["n"] + right["n"]
    right_weight = right["n"] / np.maximum(n, 1)
    delta = right["mean"] - left["mean"]
    return {
        "n": n,
        "mean": left["mean"] + delta * right_weight,
        "squares": left["squares"]
        + right["squares"]
        + delta * delta * left["n"] * right_weight,
        "products": left["products"]
        + right["products"]
        + delta * delta.T * left["n"] * right_weight,
        "low": np.minimum(left["low"], right["low"]),
        "high": np.maximum(left["high"], right["high"]),
    }
