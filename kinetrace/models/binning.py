"""Training data binned to one byte per feature, materialised once and shared by all tree models."""

import math
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, expr, lit, when, xxhash64

from kinetrace.functions import sql_text
from kinetrace.models.value_counts import MAX_BINS
from kinetrace.operators.frames import Lookup
from kinetrace.operators.matrices import (
    Matrix,
    pack_rows,
    row_ranges,
    rows_per_batch,
    run_starts,
    to_matrix,
    to_rows,
    unpack_rows,
)
from kinetrace.session import MAX_GROUP_ROWS, broadcast_checked, memoize, get_setting
from kinetrace.sources.storage import materialise

_MAX_BLOCK_ROWS = 1 << 20
_MAX_BLOCK_CELLS = 1 << 25


@dataclass(frozen=True)
class Binned:
    """Materialised ``rows`` with ``row_id``, ``class_no``, null ``features`` and ``bins`` from the thresholds ``cuts``.

    ``coarse_rows`` also keeps ``features`` for rows that have identical bins but different classes and can only be
    separated by their raw values, and returns whether any such rows exist. ``exact_rows`` keeps ``features`` for
    every row. Raw features take eight times the space of bins, so both variants are materialised lazily.
    """

    cuts: np.ndarray
    rows: DataFrame
    coarse_rows: Callable[[], tuple[DataFrame, bool]]
    exact_rows: Callable[[], DataFrame]

    @classmethod
    def of(cls, df: DataFrame, cuts: np.ndarray, class_sizes: np.ndarray) -> "Binned":
        """Bin the features of ``df`` and materialise the result."""
        binned_df = df.withColumn("bins", bins_column(df.sparkSession, cuts))

        def store(output_df: DataFrame) -> DataFrame:
            return materialise(
                _partition_by_class(output_df, class_sizes, len(cuts)), "binned-rows"
            )

        def build_coarse_rows() -> tuple[DataFrame, bool]:
            ambiguous_bins = _find_ambiguous_bin_hashes(stored_df)
            if ambiguous_bins.rows.isEmpty():
                return stored_df.drop("digest"), False
            flagged_df = binned_df.withColumn("cell", xxhash64("bins")).join(
                ambiguous_bins.side, "cell", "left"
            )
            return (
                store(
                    _with_features_if(flagged_df, F.col("is_mixed")).select(
                        *binned_df.columns
                    )
                ),
                True,
            )

        stored_df = store(
            _with_features_if(
                binned_df.withColumn("digest", xxhash64("features")), lit(False)
            )
        )
        return cls(
            cuts,
            stored_df.drop("digest"),
            memoize(build_coarse_rows),
            memoize(lambda: store(binned_df)),
        )


@dataclass(frozen=True)
class BinnedValues:
    """A compact substitute for a feature matrix that uses little more memory than its ``bins``.

    Samples without raw features use their bin's upper edge, which falls on the same side of every cut.

    Attributes:
        known: Raw feature values of the samples that have them.
        slots: Each sample's column index in ``known``, or -1 if absent.
    """

    bins: np.ndarray
    tops: np.ndarray
    known: np.ndarray
    slots: np.ndarray


Values = np.ndarray | BinnedValues


@dataclass(frozen=True)
class Block:
    """Binned rows held in memory by a task. ``bins`` and ``values`` have shape (features, samples)."""

    ids: np.ndarray
    classes: np.ndarray
    bins: np.ndarray
    values: Values

    @classmethod
    def of(cls, table: pa.Table, cuts: np.ndarray) -> "Block":
        """Unpack rows of a ``Binned`` table."""
        return cls.of_tables([table], cuts)

    @classmethod
    def of_tables(cls, tables: Iterable[pa.Table], cuts: np.ndarray) -> "Block":
        """Unpack several tables into one block. Only one input table needs to be in memory at a time."""
        buffers: list[list[np.ndarray]] = [[] for _ in range(5)]
        for table in tables:
            features = table["features"].drop_null()
            values = np.empty((len(cuts), len(features)))
            for chunk in row_ranges(len(features), rows_per_batch(8 * len(cuts))):
                values[:, chunk] = to_matrix(features[chunk]).T
            metadata = (
                col.to_numpy().copy()
                for col in (
                    table["row_id"],
                    table["class_no"],
                    table["features"].is_valid(),
                )
            )
            for buffer, array in zip(
                buffers, (*metadata, unpack_bins(table["bins"]), values)
            ):
                buffer.append(array)
        ids, classes, has_features, bins, values = map(_concat_and_release, buffers)
        if not has_features.all():
            slots = np.where(has_features, has_features.cumsum(dtype=np.int32) - 1, -1)
            values = BinnedValues(bins, bin_edges(cuts)[:, 1:].copy(), values, slots)
        return cls(ids, classes, bins, values)

    @cached_property
    def ranks(self) -> np.ndarray:
        """Zero-based dense rank of each value within its feature. Requires ``values`` to be a dense array."""
        return np.array(
            [
                np.unique(row, return_inverse=True)[1].astype(np.int32)
                for row in self.values
            ]
        )

    @cached_property
    def raised(self) -> np.ndarray:
        """A packed bitmask per sample, with a bit set for each feature whose value is above the lowest bin."""
        chunks = row_ranges(len(self.ids), rows_per_batch(8 * len(self.bins)))
        return np.vstack(
            [np.packbits(self.bins[:, chunk].T.copy(), axis=1) for chunk in chunks]
        )

    def knows(self, samples: np.ndarray) -> np.ndarray:
        """Return whether raw feature values are available for each index in ``samples``."""
        return (
            np.full(len(samples), True)
            if isinstance(self.values, np.ndarray)
            else self.values.slots[samples] >= 0
        )

    def take(self, samples: np.ndarray) -> "Block":
        """Return a block of the selected samples, with their values as a dense array."""
        values = gather_feature_values(
            self.values, np.arange(len(self.bins))[:, None], samples
        )
        return Block(
            self.ids[samples],
            self.classes[samples],
            self.bins.take(samples, axis=1),
            values,
        )


def gather_feature_values(
    values: Values, features: np.ndarray, samples: np.ndarray
) -> np.ndarray:
    """Return the value at each (feature, sample) index pair."""
    if isinstance(values, np.ndarray):
        return values.ravel().take(features * np.intp(values.shape[1]) + samples)
    result = gather_feature_values(
        values.tops, features, gather_feature_values(values.bins, features, samples)
    )
    if values.known.size:
        features, slots = np.broadcast_arrays(features, values.slots.take(samples))
        raw_indices = np.nonzero(slots >= 0)
        result[raw_indices] = values.known[features[raw_indices], slots[raw_indices]]
    return result


def find_split_bins(
    features: np.ndarray, thresholds: np.ndarray, cuts: np.ndarray
) -> np.ndarray:
    """Return the bins containing a split threshold, as ``feature * MAX_BINS + bin``. Ignores thresholds at a cut."""
    upper_edges = bin_edges(cuts)[:, 1:].ravel()
    bins = features * np.intp(MAX_BINS)
    for level in range(1, MAX_BINS.bit_length()):
        step = MAX_BINS >> level
        bins += step * (upper_edges.take(bins + (step - 1)) < thresholds)
    return np.unique(bins[upper_edges.take(bins) != thresholds])


def max_block_rows(spark: SparkSession, num_features: int) -> int:
    """Return the maximum number of rows a task holds in one ``Block``, given the feature count."""
    return max(
        min(
            get_setting(spark, MAX_GROUP_ROWS),
            _MAX_BLOCK_ROWS,
            _MAX_BLOCK_CELLS // num_features,
        ),
        1,
    )


def bin_edges(cuts: np.ndarray) -> np.ndarray:
    """Return the bin edges of each feature. Bin ``b`` covers ``(edges[b], edges[b + 1]]``."""
    return np.pad(
        cuts,
        ((0, 0), (1, 1)),
        constant_values=(np.finfo(float).min, np.finfo(float).max),
    )


def to_bins(features: Matrix, cuts: np.ndarray) -> np.ndarray:
    """Convert feature values to uint8 bin indices with shape (features, samples)."""
    if isinstance(features, np.ndarray):
        return np.array(
            [
                edges.searchsorted(values).astype(np.uint8)
                for edges, values in zip(cuts, features.T)
            ]
        )
    bins = (
        (cuts < 0)
        .sum(axis=1, keepdims=True)
        .astype(np.uint8)
        .repeat(len(features), axis=1)
    )
    order = features.columns.argsort()
    samples = features.rows
    for entries in np.split(order, run_starts(features.columns[order]))[1:]:
        feature = features.columns[entries[0]]
        bins[feature, samples[entries]] = cuts[feature].searchsorted(
            features.values[entries]
        )
    return bins


def bins_column(spark: SparkSession, cuts: np.ndarray) -> Column:
    """Return a binary column with the packed bin indices of ``features``."""
    get_cuts = broadcast_checked(spark, cuts, "The thresholds")

    def pack(vectors: pa.Array) -> pa.Array:
        chunks = row_ranges(len(vectors), 8 * rows_per_batch(len(get_cuts())))
        return pa.concat_arrays(
            [
                pack_rows(to_bins(to_rows(vectors[chunk]), get_cuts()).T)
                for chunk in chunks
            ]
        )

    return arrow_udf(pack, "binary")("features")


def unpack_bins(packed: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Unpack ``bins_column`` values into the matrix layout returned by ``to_bins``."""
    bins = np.empty((len(packed[0].as_py()), len(packed)), np.uint8)
    for chunk in row_ranges(len(packed), rows_per_batch(8 * len(bins))):
        bins[:, chunk] = unpack_rows(packed[chunk], np.uint8).T
    return bins


def _concat_and_release(pieces: list[np.ndarray]) -> np.ndarray:
    """Concatenate ``pieces`` along the last axis, then clear the list to free memory."""
    result = pieces[0] if len(pieces) == 1 else np.concatenate(pieces, axis=-1)
    pieces.clear()
    return result


def _partition_by_class(
    df: DataFrame, class_sizes: np.ndarray, num_features: int
) -> DataFrame:
    """Repartition large inputs by class so that each task's histograms cover only a few classes."""
    spark = df.sparkSession
    num_rows = int(class_sizes.sum())
    if num_rows <= (block_rows := max_block_rows(spark, num_features)):
        return df
    # Each pass runs one task per file, so size the files evenly and make their count a multiple of the core count.
    num_cores = spark.sparkContext.defaultParallelism
    block_rows = math.ceil(
        num_rows / (num_cores * math.ceil(num_rows / block_rows / num_cores))
    )
    offsets, sizes = (
        sql_text.sql_array(array, "bigint")
        for array in (class_sizes.cumsum() - class_sizes, class_sizes)
    )
    partition_id = expr(
        f"int(({offsets}[class_no] + pmod(xxhash64(row_id), {sizes}[class_no])) div {block_rows})"
    )
    return df.repartitionById(
        -(-num_rows // block_rows), partition_id
    ).sortWithinPartitions("class_no")


def _with_features_if(df: DataFrame, condition: Column) -> DataFrame:
    return df.withColumn("features", when(condition, F.col("features")))


def _find_ambiguous_bin_hashes(df: DataFrame) -> Lookup:
    """Find the hashes of bin vectors shared by rows that differ in both class and feature ``digest``."""
    class_varies, values_vary = (
        F.min(col) < F.max(col) for col in ("class_no", "digest")
    )
    cells_df = df.groupBy(xxhash64("bins").alias("cell")).agg(
        (class_varies & values_vary).alias("is_mixed")
    )
    return Lookup.of(cells_df.where("is_mixed"), "mixed-bins")
