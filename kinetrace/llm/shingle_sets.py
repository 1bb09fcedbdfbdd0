"""Build each document's set of word shingles, sorted by ascending document frequency.

Documents are hash-partitioned into blocks of a few megabytes. Shingle counts are pre-aggregated per
block and shuffled to hash buckets, which return a one-byte frequency class per shingle. A shingle is
shuffled once per block however many documents contain it, and no global shingle table is stored or broadcast.
"""

import math
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length, pmod, xxhash64

from kinetrace.llm.batches import (
    Words,
    lengths_to_offsets,
    offsets_to_parent_indices,
    pack_arrays,
    unpack_arrays,
)
from kinetrace.llm.corpus import text_or_empty

BLOCK_BYTES = 3 << 20
_BLOCKS_PER_BUCKET = 2
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# A shingle's sort key packs its frequency class above this many bits of its hash.
_HASH_BITS = 55


def build_ordered_shingle_sets(
    docs: DataFrame,
    shingle_size: int,
    threshold: Fraction,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return one row per row of ``docs``, with ``doc_id`` and:

    - ``n_shingles``: the number of distinct shingles in the document.
    - ``shared``: the shingles that also occur in other documents, rarest first. Shingles unique to the
      document would sort before them. Empty if too few are shared to reach ``threshold`` with any document.
    - ``centrality``: the scaled mean frequency class of its shingles.
    - ``fingerprint``: a digest of the set, or null if no other document can have the same set.
    """
    texts_df = docs.select(
        docs["doc_id"].cast("long").alias("doc_id"), text_or_empty().alias("text")
    )
    num_blocks = math.ceil(
        (texts_df.agg(F.sum(octet_length("text") + 32)).first()[0] or 1) / block_bytes
    )
    num_buckets = math.ceil(num_blocks / _BLOCKS_PER_BUCKET)
    blocked_df = texts_df.withColumn(
        "block", pmod(xxhash64("doc_id", "text"), lit(num_blocks))
    )
    counts_df = blocked_df.groupBy("block").applyInArrow(
        lambda block: _count_block_shingles(block, shingle_size, num_buckets),
        "bucket bigint, sender bigint, keys binary, counts binary",
    )
    classes_df = counts_df.groupBy("bucket").applyInArrow(
        lambda bucket: _compute_frequency_classes(bucket),
        "receiver bigint, part bigint, classes binary",
    )
    return (
        blocked_df.groupBy("block")
        .cogroup(classes_df.groupBy("receiver"))
        .applyInArrow(
            lambda block, class_table: _sort_block_shingles(
                block, class_table, shingle_size, threshold
            ),
            "doc_id bigint, n_shingles bigint, shared array<bigint>, centrality bigint, fingerprint binary",
        )
    )


def hash_shingles(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit hash and text index of each shingle of ``shingle_size`` lower-cased words.

    A text with at least one word but fewer than ``shingle_size`` produces a single shingle.
    """
    words = Words.of(pc.ascii_lower(texts))
    distinct_words = words.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, distinct_words), np.uint64, len(distinct_words)
    )
    word_counts = np.diff(words.offsets)
    # Zero-pad each text so that a short text still fills one shingle.
    padded_offsets = words.offsets + shingle_size * np.arange(len(texts) + 1)
    padded = np.zeros(padded_offsets[-1] + shingle_size, np.uint64)
    padded[
        np.arange(len(words.codes))
        + shingle_size * offsets_to_parent_indices(words.offsets)
    ] = word_hashes[words.codes]
    hashes = np.zeros(padded_offsets[-1], np.uint64)
    for i in range(shingle_size):
        hashes += padded[i : i + len(hashes)]
        hashes *= _HASH_MULTIPLIER
        hashes ^= hashes >> 29
    shingle_offsets = lengths_to_offsets(
        np.maximum(word_counts - shingle_size + 1, word_counts > 0)
    )
    doc_indices = offsets_to_parent_indices(shingle_offsets)
    return (
        hashes[
            np.arange(len(doc_indices))
            + (padded_offsets - shingle_offsets)[doc_indices]
        ],
        doc_indices,
    )


def _build_block_shingle_sets(
    block: pa.Table, shingle_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the block's sorted distinct shingles and its deduplicated (document index, shingle index) pairs."""
    hashes, doc_indices = hash_shingles(block["text"].combine_chunks(), shingle_size)
    shingles, shingle_indices = np.unique(hashes, return_inverse=True)
    pairs = np.sort(doc_indices << 32 | shingle_indices)
    pairs = pairs[np.diff(pairs, prepend=-1) > 0]
    return shingles, pairs >> 32, pairs & 0xFFFFFFFF


def _count_block_shingles(
    block: pa.Table, shingle_size: int, num_buckets: int
) -> pa.Table:
    """Count the documents per shingle in a block, returning one row per non-empty bucket.

    The upper 32 bits of a hash select the bucket, and the lower 32 bits are the key within it.
    A key collision only overestimates frequencies, which does not change which documents match.
    """
    shingles, _, shingle_indices = _build_block_shingle_sets(block, shingle_size)
    bucket_ids, bucket_starts = np.unique(
        ((shingles >> 32) * np.uint64(num_buckets) >> 32).astype(np.int64),
        return_index=True,
    )
    offsets = np.append(bucket_starts, len(shingles))
    return pa.table(
        {
            "bucket": bucket_ids,
            "sender": np.full(len(bucket_ids), block["block"][0].as_py()),
            "keys": pack_arrays(shingles.astype(np.uint32), offsets),
            "counts": pack_arrays(
                np.bincount(shingle_indices).astype(np.uint32), offsets
            ),
        }
    )


def _compute_frequency_classes(bucket: pa.Table) -> pa.Table:
    """Return each key's frequency class in input order: ``floor(8 * log2(document frequency))``, capped at 255."""
    keys, offsets = unpack_arrays(bucket["keys"], np.uint32)
    _, key_indices = np.unique(keys, return_inverse=True)
    doc_frequencies = np.bincount(
        key_indices, unpack_arrays(bucket["counts"], np.uint32)[0]
    )
    classes = np.minimum(8 * np.log2(doc_frequencies), 255).astype(np.uint8)
    packed_classes = pack_arrays(classes[key_indices], offsets)
    return pa.table(
        {
            "receiver": bucket["sender"],
            "part": bucket["bucket"],
            "classes": packed_classes,
        }
    )


def _sort_block_shingles(
    block: pa.Table, class_table: pa.Table, shingle_size: int, threshold: Fraction
) -> pa.Table:
    shingles, doc_indices, shingle_indices = _build_block_shingle_sets(
        block, shingle_size
    )
    classes, _ = unpack_arrays(class_table.sort_by("part")["classes"], np.uint8)
    sort_keys = classes.astype(np.int64) << _HASH_BITS | (
        shingles >> (64 - _HASH_BITS)
    ).astype(np.int64)
    is_shared = classes[shingle_indices] > 0
    set_sizes = np.bincount(doc_indices, minlength=len(block))
    shared_sizes = np.bincount(doc_indices[is_shared], minlength=len(block))
    shared_sizes[
        shared_sizes * threshold.denominator < set_sizes * threshold.numerator
    ] = 0
    shared_shingles = sort_keys[
        shingle_indices[is_shared & (shared_sizes > 0)[doc_indices]]
    ]
    offsets = lengths_to_offsets(shared_sizes)
    fingerprints = [None] * len(block)
    for row in np.flatnonzero(shared_sizes):
        doc_shingles = shared_shingles[offsets[row] : offsets[row + 1]]
        doc_shingles.sort()
        if len(doc_shingles) == set_sizes[row]:
            fingerprints[row] = xxhash.xxh3_128_digest(doc_shingles.tobytes())
    class_sums = np.bincount(doc_indices, classes[shingle_indices], len(block)).astype(
        np.int64
    )
    return pa.table(
        {
            "doc_id": block["doc_id"],
            "n_shingles": set_sizes,
            "shared": pa.ListArray.from_arrays(
                offsets.astype(np.int32), shared_shingles
            ),
            "centrality": 10_000 * class_sums // np.maximum(set_sizes, 1),
            "fingerprint": pa.array(fingerprints, pa.binary()),
        }
    )
