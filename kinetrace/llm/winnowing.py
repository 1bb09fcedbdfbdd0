"""Document fingerprinting by winnowing (Schleimer, Wilkerson and Aiken, 2003), using only Spark built-ins.

Text is lower-cased and split into symbols (words by default). A rolling hash is computed over the k-grams, and the
minimum of each window of consecutive hashes is selected, taking the rightmost on ties. Two texts with a common passage
of ``gram + window - 1`` symbols always share a hash from it, while a passage shorter than ``gram`` never matches.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_intersect,
    array_join,
    array_union,
    bitwise_not,
    coalesce,
    col,
    concat_ws,
    count,
    element_at,
    flatten,
    greatest,
    inline,
    least,
    lit,
    lower,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftrightunsigned,
    size,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from kinetrace.llm.corpus import read_documents, expand_struct
from kinetrace.llm.scratch import materialise
from kinetrace.llm.spans import let
from kinetrace.operators.skew import salted_join

# Split on whitespace. Thai, Lao, Chinese and Japanese have no spaces between words, so each character is a symbol.
WORD_PATTERN = r"[^\s\u0e00-\u0eff\u2e80-\u9fff]++|\S"
CHARACTER_PATTERN = r"\S"

# Appending to an array copies it, so the rolling hash is computed in chunks of this many positions.
_RUN = 16
_LOW_32_BITS_MASK = (1 << 32) - 1


@dataclass(frozen=True)
class WinnowingScheme:
    """Winnowing parameters: ``gram`` symbols per k-gram, ``window`` k-grams per window, and the ``symbol`` regex."""

    gram: int = 5
    window: int = 8
    symbol: str = WORD_PATTERN

    def __post_init__(self) -> None:
        if not 0 < self.gram < 64 or self.window < 1:
            raise ValueError(
                "gram must lie between 1 and 63, and window must be at least 1"
            )

    @property
    def guarantee(self) -> int:
        """Minimum length, in symbols, at which a shared passage is guaranteed to be detected."""
        return self.gram + self.window - 1

    def fingerprint(self, text: Column) -> Column:
        """Return the selected k-grams in text order, each with its zero-based start ``position`` and ``hash``.

        A text shorter than a k-gram is treated as one k-gram, and fewer than ``window`` k-grams as one window.
        Returns an empty array if the text is null or has no symbols.
        """
        symbols = regexp_extract_all(
            lower(coalesce(text.cast("string"), lit(""))), lit(self.symbol), 0
        )

        def winnow(hashes: Column) -> Column:
            return when(
                size(hashes) > 0, let(self._rolling_hashes(hashes), self._minima)
            ).otherwise(array())

        return let(transform(symbols, lambda symbol: xxhash64(symbol)), winnow)

    def _rolling_hashes(self, symbols: Column) -> Column:
        """Compute cyclic polynomial hashes (Cohen, 1997). Each step rotates the hash, drops a symbol and adds one."""

        def append_next_hash(hashes: Column, delta: Column) -> Column:
            return array_append(
                hashes, _rotate_left(element_at(hashes, -1), 1).bitwiseXOR(delta)
            )

        def hash_chunk(start: Column) -> Column:
            first_kgram = F.slice(symbols, start + 1, self.gram)
            seed = aggregate(
                first_kgram,
                lit(0).cast("long"),
                lambda acc, x: _rotate_left(acc, 1).bitwiseXOR(x),
            )
            outgoing, incoming = (
                F.slice(symbols, start + 1 + offset, _RUN - 1)
                for offset in (0, self.gram)
            )
            deltas = zip_with(
                outgoing,
                incoming,
                lambda old, new: _rotate_left(old, self.gram).bitwiseXOR(new),
            )
            return aggregate(deltas, array(seed), append_next_hash)

        max_start = greatest(size(symbols) - self.gram, lit(0))
        return F.slice(
            flatten(transform(sequence(lit(0), max_start, lit(_RUN)), hash_chunk)),
            1,
            max_start + 1,
        )

    def _minima(self, hashes: Column) -> Column:
        """Select each window's minimum by the upper 32 hash bits. The lower 32 encode the position to break ties."""

        def widen_window(minima: Column, step: int) -> Column:
            shifted = F.slice(minima, step + 1, size(minima))
            return zip_with(minima, shifted, lambda left, right: least(left, right))

        def decode_key(key: Column) -> Column:
            position = bitwise_not(key).bitwiseAND(_LOW_32_BITS_MASK).cast("int")
            return struct(position.alias("position"), hashes[position].alias("hash"))

        minima, width = (
            transform(
                hashes, lambda x, i: x.bitwiseOR(_LOW_32_BITS_MASK).bitwiseXOR(i)
            ),
            1,
        )
        while step := min(width, self.window - width):
            minima, width = let(minima, partial(widen_window, step=step)), width + step
        num_windows = greatest(size(hashes) - self.window + 1, lit(1))
        return transform(array_distinct(F.slice(minima, 1, num_windows)), decode_key)


FIVE_WORD_SCHEME = WinnowingScheme()


def fingerprint_documents(
    docs: DataFrame, scheme: WinnowingScheme = FIVE_WORD_SCHEME
) -> DataFrame:
    """Add or replace the ``fingerprint`` column, computed from the full ``text`` without a shuffle.

    Identical texts and duplicate rows get identical fingerprints. Null text gets an empty one; empty input stays empty.
    """
    return compare_texts(docs, {}, scheme)


def compare_texts(
    docs: DataFrame,
    other_texts: Mapping[str, Column],
    scheme: WinnowingScheme = FIVE_WORD_SCHEME,
) -> DataFrame:
    """Add ``fingerprint`` as in ``fingerprint_documents`` and compare it with ``other_texts``, such as revisions.

    Each entry adds ``NAME_fingerprint`` and ``near_NAME``, its ``fingerprint_similarity`` to ``fingerprint``.
    """
    texts = {
        "fingerprint": col("text"),
        **{f"{name}_fingerprint": text for name, text in other_texts.items()},
    }
    fingerprints_df = expand_struct(
        docs,
        struct(*(scheme.fingerprint(text).alias(name) for name, text in texts.items())),
    )
    return fingerprints_df.withColumns(
        {
            f"near_{name}": fingerprint_similarity(
                col("fingerprint"), col(f"{name}_fingerprint")
            )
            for name in other_texts
        }
    )


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two fingerprints' hashes, ignoring positions, or 1 if both are empty."""
    intersection_size, union_size = (
        size(op(left["hash"], right["hash"])) for op in (array_intersect, array_union)
    )
    return coalesce(try_divide(intersection_size, union_size), lit(1.0))


def format_fingerprint(fingerprint: Column) -> Column:
    """Format a fingerprint as comma-separated ``position:hash`` pairs, with hashes in hexadecimal."""
    return array_join(
        transform(fingerprint, lambda x: concat_ws(":", x.position, F.hex(x["hash"]))),
        ",",
    )


def find_kgram_origins(fingerprints_df: DataFrame) -> DataFrame:
    """Return one row per selected k-gram that is also in the fingerprint of a document with a lower id.

    Each row has ``doc_id`` and ``position``, plus the ``origin_id`` and ``origin_position`` of the first
    occurrence. Output for a widely shared passage grows with the number of documents, not document pairs. Rows
    with a null id are dropped, and duplicate input rows are not deduplicated.
    """
    kgrams_df = fingerprints_df.where("doc_id IS NOT NULL").select(
        "doc_id", inline("fingerprint")
    )
    kgrams_df = materialise(kgrams_df, "chosen-grams")
    first_occurrence = F.min(
        struct(
            col("doc_id").alias("origin_id"), col("position").alias("origin_position")
        )
    )
    stats_df = kgrams_df.groupBy("hash").agg(
        first_occurrence.alias("first"),
        F.max("doc_id").alias("last"),
        count("*").alias("count"),
    )
    origins_df = materialise(
        stats_df.where("first.origin_id < last").select("hash", "count", "first.*"),
        "gram-origins",
    )
    joined_df = salted_join(
        kgrams_df, origins_df, ["hash"], struct("doc_id", "position"), sizes=origins_df
    )
    return joined_df.where("origin_id < doc_id").select(
        "doc_id", "position", "origin_id", "origin_position"
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's winnowed five-word hashes and their positions."""
    return fingerprint_documents(read_documents(spark, data_dir)).select(
        "doc_id", "fingerprint"
    )


def borrowed_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find word positions where a document repeats one with a lower id. Passages of 12+ words are always detected."""
    return find_kgram_origins(document_fingerprints(spark, data_dir))


def _rotate_left(value: Column, num_bits: int) -> Column:
    return shiftleft(value, num_bits).bitwiseOR(
        shiftrightunsigned(value, 64 - num_bits)
    )
