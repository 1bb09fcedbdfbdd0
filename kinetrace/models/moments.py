"""Per-label counts, means, variances and scatter matrices, computed with map-side partial aggregation."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, size, when

from kinetrace.operators.matrices import is_sparse, to_lists, to_matrix
from kinetrace.session import (
    MAX_BROADCAST_BYTES,
    broadcast_checked,
    check_broadcast_size,
    get_setting,
)

MAX_LABELS = 10_000

_INITIAL_LABEL_LIMIT = 1000


@dataclass(frozen=True)
class LabelMoments:
    """Counts, means and population variances, with one row per label in ascending order."""

    labels: np.ndarray
    counts: np.ndarray
    means: np.ndarray
    variances: np.ndarray

    @property
    def priors(self) -> np.ndarray:
        """The fraction of rows with each label."""
        return self.counts / self.counts.sum()

    @property
    def total_variances(self) -> np.ndarray:
        """Each feature's variance over all rows, exactly 0 for a constant feature."""
        offsets = self.means - self.means[0]
        return self.priors @ (self.variances + (offsets - self.priors @ offsets) ** 2)


def feature_vector(df: DataFrame) -> Column:
    """Return the ``features`` column as an MLlib vector."""
    return col("features") if is_sparse(df) else array_to_vector("features")


def label_moments(
    df: DataFrame, label_col: str = "label", max_labels: int = MAX_LABELS
) -> LabelMoments:
    """Compute the moments of ``features`` for each value of the integer column ``label_col``.

    The first collect is capped at a safe size. Larger results are size-checked before being collected in full.
    """
    spark = df.sparkSession
    summary = Summarizer.metrics("count", "mean", "variance").summary(
        feature_vector(df)
    )
    moments = concat(
        vector_to_array("summary.mean"), vector_to_array("summary.variance")
    ).alias("both")
    stats_df = (
        df.groupBy(label_col)
        .agg(summary.alias("summary"))
        .select(label_col, "summary.count", moments)
    )
    label_limit = min(max_labels, _INITIAL_LABEL_LIMIT)
    within_size_limit = size("both") <= get_setting(spark, MAX_BROADCAST_BYTES) // (
        8 * label_limit
    )
    stats = (
        stats_df.withColumn("both", when(within_size_limit, col("both")))
        .limit(label_limit + 1)
        .toArrow()
    )
    if len(stats) > label_limit or stats["both"].null_count:
        label_count, value_count = stats_df.agg(count("*"), F.sum(size("both"))).first()
        if label_count > max_labels:
            raise ValueError(f"More than {max_labels} labels")
        check_broadcast_size(spark, 8 * value_count, "The labels' moments")
        stats = stats_df.toArrow()
    labels, counts, moments = stats.sort_by(label_col).columns
    (means, variances), counts = np.hsplit(to_matrix(moments), 2), counts.to_numpy()
    variances = variances * (counts[:, None] - 1) / counts[:, None]
    return LabelMoments(
        labels.to_numpy().astype(np.int64), counts, means.copy(), variances
    )


def mean_vectors(df: DataFrame) -> DataFrame:
    """Compute the mean of ``features`` per ``label``."""
    mean = vector_to_array(Summarizer.mean(array_to_vector("features")))
    return df.groupBy("label").agg(mean.alias("features"))


def scatter_matrices(
    df: DataFrame,
    means: np.ndarray,
    class_pools: np.ndarray,
    class_numbers: np.ndarray | None = None,
) -> np.ndarray:
    """Sum the outer products of ``features``, centred on the mean of each row's ``class_no``.

    ``class_pools`` maps each class to the output matrix it contributes to. Classes are numbered
    from 0 unless ``class_numbers`` is given, which must be in ascending order.
    """
    spark = df.sparkSession
    feature_count = means.shape[1]
    check_broadcast_size(
        spark,
        8 * (int(class_pools.max()) + 1) * feature_count**2,
        "The scatter matrices",
    )
    known_classes = np.arange(len(means)) if class_numbers is None else class_numbers
    get_broadcast = broadcast_checked(
        spark, (known_classes, means, class_pools), "The class means"
    )

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sorted_classes, class_means, pools = get_broadcast()
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            class_indices = sorted_classes.searchsorted(batch["class_no"].to_numpy())
            centred = to_matrix(batch["features"]) - class_means[class_indices]
            for pool in np.unique(pools[class_indices]).tolist():
                block = centred[pools[class_indices] == pool]
                sums[pool] = sums.get(pool, 0) + block.T @ block
        for pool, total in sums.items():
            yield pa.record_batch(
                {"pool": [pool], "cells": to_lists(total.reshape(1, -1))}
            )

    totals = (
        df.select("class_no", "features")
        .mapInArrow(compute_partial_sums, "pool bigint, cells array<double>")
        .groupBy("pool")
        .agg(vector_to_array(Summarizer.sum(array_to_vector("cells"))).alias("cells"))
        .toArrow()
    )
    matrices = np.zeros((class_pools.max() + 1, feature_count * feature_count))
    matrices[totals["pool"].to_numpy()] = to_matrix(totals["cells"])
    return matrices.reshape(-1, feature_count, feature_count)
