"""Hierarchical best-fit packing of token pieces into training sequences."""

import math
from bisect import bisect_left, insort
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    count_if,
    crc32,
    lit,
    monotonically_increasing_id,
    pmod,
    raise_error,
    sort_array,
    struct,
    when,
    xxhash64,
)

from kinetrace.llm.corpus import read_documents, make_temp_column_names
from kinetrace.llm.scratch import materialise
from kinetrace.llm.token_counts import resolve_tokenizer_path
from kinetrace.llm.token_pieces import tokenize_into_pieces
from kinetrace.operators.frames import union_all

_TOKENIZER, _CAPACITY = "word_bpe_49k.json", 2048
_PLACEMENT_SCHEMA = "row bigint, sequence_id bigint, offset bigint, fill bigint"


def best_fit_decreasing(
    sizes: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's bin id (the index of the bin's first item) and its offset within that bin.

    Items are placed in descending size order, with ties in input order. Each goes into the fullest bin
    that fits it, with ties going to the most recently updated bin.
    """
    bin_ids = np.empty(len(sizes), np.int64)
    offsets = np.empty(len(sizes), np.int64)
    free_spaces: list[int] = []
    bins_by_free_space: dict[int, list[int]] = defaultdict(list)
    order = np.argsort(-sizes, kind="stable")
    for item, size in zip(order.tolist(), sizes[order].tolist()):
        fit_index = bisect_left(free_spaces, size)
        bin_id, free_space = item, capacity
        if fit_index < len(free_spaces):
            free_space = free_spaces[fit_index]
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                del free_spaces[fit_index]
        bin_ids[item], offsets[item] = bin_id, capacity - free_space
        if not bins_by_free_space[free_space - size]:
            insort(free_spaces, free_space - size)
        bins_by_free_space[free_space - size].append(bin_id)
    return bin_ids, offsets


def pack_pieces(
    pieces: DataFrame,
    capacity: int,
    full_share: float = 0.995,
    group_rows: int = 50_000,
    min_gain: float = 1e-4,
) -> DataFrame:
    """Add ``sequence_id`` and a contiguous ``offset`` to each piece. ``length`` must be between 1 and ``capacity``.

    Pieces are packed by best fit in groups of about ``group_rows``. Bins filled to at least ``full_share``
    of capacity are final. The rest become the items of the next level, which merges underfull bins across
    groups. Packing stops when a level has a single group or reduces its bin count by a fraction of at most
    ``min_gain``. A task therefore handles only one group at a time, and the number of levels does not scale
    with the corpus. Only row ids and lengths are shuffled between levels, and each level is materialised.

    Existing ``sequence_id`` and ``offset`` columns are overwritten. Duplicate rows are packed separately,
    and empty input returns no rows.
    """
    [row_id_col] = make_temp_column_names(1)
    indexed = materialise(
        pieces.drop("sequence_id", "offset").withColumn(
            row_id_col, monotonically_increasing_id()
        ),
        "pieces",
    )
    length = col("length").cast("long")
    validated_length = when(length.between(1, capacity), length).otherwise(
        raise_error("A piece does not fit a sequence")
    )
    placements = indexed.select(
        row_id_col, row_id_col, lit(0).cast("long"), validated_length
    ).toDF("row", "sequence_id", "offset", "fill")
    is_open = col("fill") < capacity
    is_bin_start = col("offset") == 0
    finalised = []
    prev_n_open_bins = None
    while True:
        underfull = placements.where(is_open)
        n_open_rows, n_open_bins, n_bins = placements.agg(
            *map(count_if, (is_open, is_open & is_bin_start, is_bin_start))
        ).first()
        if n_open_bins < 2 or (
            prev_n_open_bins
            and prev_n_open_bins - n_bins <= min_gain * prev_n_open_bins
        ):
            break
        finalised.append(placements.where(~is_open))
        n_groups = math.ceil(n_open_rows / group_rows)
        group_key = pmod(
            xxhash64("sequence_id", lit(len(finalised))), lit(n_groups)
        ).alias("group")
        merged = underfull.groupBy(group_key).applyInArrow(
            lambda table: _merge_bins(table, capacity), _PLACEMENT_SCHEMA
        )
        placements = materialise(merged, "packing-level")
        prev_n_open_bins = n_open_bins
        is_open = col("fill") < full_share * capacity
        if n_groups == 1:
            break
    all_placements = union_all([*finalised, placements]).select(
        col("row").alias(row_id_col), "sequence_id", "offset"
    )
    return indexed.join(all_placements, row_id_col).drop(row_id_col)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Build one training row per ``sequence_id``, with its token ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    grouped = packed.groupBy("sequence_id").agg(
        sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("pieces")
    )
    ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    ).alias("ids")
    return grouped.select(
        "sequence_id",
        ids,
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
    )


def packing_layout(
    docs: DataFrame, tokenizer_dir: str | None = None, capacity: int = _CAPACITY
) -> DataFrame:
    """Return the sequence and offset of each document piece, with a checksum in place of its token ids."""
    pieces = tokenize_into_pieces(
        docs, resolve_tokenizer_path(_TOKENIZER, tokenizer_dir), capacity
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), capacity
    )


def packed_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the packing layout of the whole corpus for sequences of 2,048 tokens."""
    return packing_layout(read_documents(spark, data_dir), tokenizer_dir)


def training_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize and pack the whole corpus into training rows of at most 2,048 token ids."""
    pieces = tokenize_into_pieces(
        read_documents(spark, data_dir),
        resolve_tokenizer_path(_TOKENIZER, tokenizer_dir),
        _CAPACITY,
    )
    return assemble_sequences(pack_pieces(pieces, _CAPACITY))


def _merge_bins(placements: pa.Table, capacity: int) -> pa.Table:
    """Merge bins by packing each as a single item. A merged bin keeps the id of its largest source bin."""
    sequence_ids, first_rows, source_bins = np.unique(
        placements["sequence_id"].to_numpy(), return_index=True, return_inverse=True
    )
    sizes = placements["fill"].to_numpy()[first_rows]
    target_bins, bin_offsets = best_fit_decreasing(sizes, capacity)
    return pa.table(
        {
            "row": placements["row"],
            "sequence_id": sequence_ids[target_bins[source_bins]],
            "offset": placements["offset"].to_numpy() + bin_offsets[source_bins],
            "fill": np.bincount(target_bins, sizes).astype(np.int64)[
                target_bins[source_bins]
            ],
        }
    )
