"""Tokenize documents and split them into pieces that each fit in one training sequence."""

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from kinetrace.llm.batches import (
    Words,
    split_batches,
    lengths_to_offsets,
    offsets_to_parent_indices,
    pack_arrays,
    unpack_arrays,
)
from kinetrace.llm.corpus import text_or_empty
from kinetrace.llm.token_counts import MEMO_WORD_LENGTH, MEMO_WORDS, load_tokenizer

TOKEN_ID_DTYPE = np.dtype("<u4")
_WORDS_PER_CALL = 200
_SEPARATOR = "\x00"


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_path: str, max_length: int, eos_id: int = 0
) -> DataFrame:
    """Return one row per piece: ``doc_id``, ``piece``, ``start``, ``length`` and ``ids``. Other columns are dropped.

    ``eos_id`` is appended to each document's token ids, so a null or empty text yields one piece of length 1.
    Only documents longer than ``max_length`` are split. ``ids`` holds little-endian unsigned 32-bit integers.
    """
    tokenizer = load_tokenizer(tokenizer_path)
    can_encode_by_word = _ignores_whitespace(tokenizer)
    # Workers reuse broadcast values across tasks, so the cache of encoded words persists too.
    broadcast_state = docs.sparkSession.sparkContext.broadcast((tokenizer, {}))

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, cache = broadcast_state.value
        for chunk in split_batches(batches, "text"):
            texts = chunk["text"]
            ids, offsets = (
                _encode_by_word(encoder, texts, cache)
                if can_encode_by_word
                else _encode(encoder, texts.to_pylist())
            )
            ids = np.insert(ids, offsets[1:], eos_id)
            offsets = offsets + np.arange(len(offsets))
            first_piece = lengths_to_offsets(-(-np.diff(offsets) // max_length))
            doc_indices = offsets_to_parent_indices(first_piece)
            piece_indices = np.arange(len(doc_indices)) - first_piece[doc_indices]
            piece_offsets = np.append(
                offsets[doc_indices] + piece_indices * max_length, len(ids)
            )
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"].take(doc_indices),
                    "piece": piece_indices.astype(np.int32),
                    "start": piece_indices * max_length,
                    "length": np.diff(piece_offsets),
                    "ids": pack_arrays(ids, piece_offsets),
                }
            )

    texts_df = docs.select(
        docs["doc_id"].cast("long").alias("doc_id"), text_or_empty().alias("text")
    )
    return texts_df.mapInArrow(
        tokenize_batches,
        "doc_id bigint, piece int, start bigint, length bigint, ids binary",
    )


def _ignores_whitespace(tokenizer: Tokenizer) -> bool:
    """Check whether the tokenizer treats whitespace only as a separator, so words can be encoded independently."""
    words = ["Words", "stand,", "alone", "42", "times."]
    per_word_ids, _ = _encode(tokenizer, words)
    return all(
        np.array_equal(per_word_ids, _encode(tokenizer, [separator.join(words)])[0])
        for separator in (" ", " \t\n\v\f\r ")
    )


def _encode(tokenizer: Tokenizer, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token ids of all texts and the offsets of each text."""
    # Single-item batches skip computing character offsets while staying on the task's one allocated core.
    encodings = (
        tokenizer.encode_batch_fast([text], add_special_tokens=False)[0]
        for text in texts
    )
    id_arrays = [np.array(encoding.ids, TOKEN_ID_DTYPE) for encoding in encodings]
    return np.concatenate(id_arrays), lengths_to_offsets(
        [len(ids) for ids in id_arrays]
    )


def _encode_by_word(
    tokenizer: Tokenizer, texts: pa.Array, cache: dict[str, bytes]
) -> tuple[np.ndarray, np.ndarray]:
    """Encode like ``_encode``, but call the tokenizer only for words missing from ``cache``."""
    words = Words.of(texts)
    distinct_words = words.vocabulary.to_numpy(zero_copy_only=False)
    encoded = list(map(cache.get, distinct_words))
    for miss_indices in batched(
        [i for i, ids in enumerate(encoded) if ids is None], _WORDS_PER_CALL
    ):
        uncached_words = distinct_words[list(miss_indices)].tolist()
        for i, word, ids in zip(
            miss_indices, uncached_words, _encode_words(tokenizer, uncached_words)
        ):
            encoded[i] = ids
            if len(cache) < MEMO_WORDS and len(word) <= MEMO_WORD_LENGTH:
                cache[word] = ids
    ids, word_offsets = unpack_arrays(
        pa.array(encoded, pa.large_binary()).take(words.codes), TOKEN_ID_DTYPE
    )
    return ids, word_offsets[words.offsets]


def _encode_words(tokenizer: Tokenizer, words: list[str]) -> list[bytes]:
    """Return each word's packed token ids, encoding the words together unless the separator token is ambiguous."""
    ids, _ = _encode(tokenizer, [f" {_SEPARATOR} ".join([*words, ""])])
    separator_ids, _ = _encode(tokenizer, [_SEPARATOR])
    ends = np.flatnonzero(ids == separator_ids[0]) if len(separator_ids) == 1 else ()
    if len(ends) == len(words):
        starts = np.append(0, ends[:-1] + 1)
    else:
        ids, offsets = _encode(tokenizer, words)
        starts, ends = offsets[:-1], offsets[1:]
    packed = ids.tobytes()
    item_size = TOKEN_ID_DTYPE.itemsize
    return [
        packed[start:end]
        for start, end in zip(
            (starts * item_size).tolist(), (ends * item_size).tolist()
        )
    ]
