"""A common interface over byte-level and SentencePiece tokenizers: encode text to ids and map ids to bytes."""

import json
import os
from collections.abc import Sequence
from itertools import batched, chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from kinetrace.llm.batches import lengths_to_offsets, pack_arrays, unpack_arrays
from kinetrace.llm.token_counts import (
    MAX_TOKENIZER_BYTES,
    MEMO_WORD_LENGTH,
    load_tokenizer,
)

# Maximum number of words whose token ids a worker caches across texts.
MAX_CACHED_WORDS = 300_000

_SPACE_BYTE = ord(" ")
_SPACE_MARK = "▁"
_WORDS_PER_CALL = 500

# Lookup table of the bytes that can start a UTF-8 encoded whitespace character.
_IS_WHITESPACE_LEAD_BYTE = np.isin(
    np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]
)

# Byte-level vocabularies map visible Latin-1 bytes to themselves and all other bytes to code points from U+0100.
_PRINTABLE_BYTES = [
    byte for byte in range(256) if chr(byte).isprintable() and byte != _SPACE_BYTE
]
_CODE_POINT_TO_BYTE = dict(
    enumerate(sorted({*range(256)} - {*_PRINTABLE_BYTES}), start=256)
)


class Tokens(NamedTuple):
    """A ragged array of token ids, where sequence ``i`` is ``ids[offsets[i]:offsets[i + 1]]``."""

    ids: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, sequences: Sequence[np.ndarray]) -> "Tokens":
        """Concatenate token id sequences and record their offsets."""
        return cls(
            np.concatenate(sequences),
            lengths_to_offsets([len(sequence) for sequence in sequences]),
        )

    def take(self, indices: np.ndarray) -> "Tokens":
        """Return the sequences at ``indices``, in that order."""
        return Tokens(
            *unpack_arrays(
                pack_arrays(*self).cast(pa.large_binary()).take(indices), np.int32
            )
        )

    def emptied_unless(self, keep_mask: np.ndarray) -> "Tokens":
        """Return a copy with an empty sequence wherever ``keep_mask`` is false."""
        lengths = np.diff(self.offsets)
        return Tokens(
            self.ids[keep_mask.repeat(lengths)], lengths_to_offsets(lengths * keep_mask)
        )


class Vocabulary:
    """Base tokenizer. ``token_bytes`` maps ids to bytes; ``keeps_words_apart`` means words encode independently."""

    def __init__(self, token_bytes: Sequence[bytes], keeps_words_apart: bool) -> None:
        self.token_bytes = pa.array(token_bytes, pa.large_binary())
        self.lengths = pc.binary_length(self.token_bytes).to_numpy()
        self.is_space_marked = np.array(
            [token.startswith(b" ") for token in token_bytes]
        )
        self.keeps_words_apart = keeps_words_apart

    def encode(self, segments: Sequence[str]) -> Tokens:
        """Encode space-prefixed strings. Special tokens are not added, and any in the input are treated as text."""
        raise NotImplementedError

    def spells(self, tokens: Tokens, texts: pa.Array) -> np.ndarray:
        """Return whether each text's tokens decode to exactly that text with a leading space."""
        decoded = concat_by_offsets(self.token_bytes.take(tokens.ids), tokens.offsets)
        return pc.equal(decoded, _prepend_space(texts)).to_numpy(zero_copy_only=False)


class ByteLevelVocabulary(Vocabulary):
    """A byte-level tokenizer in the JSON format of the ``tokenizers`` library."""

    def __init__(self, path: str) -> None:
        self._tokenizer = load_tokenizer(path)
        spec = json.loads(self._tokenizer.to_str())
        if (spec["decoder"] or {}).get("type") != "ByteLevel" or spec["model"].get(
            "end_of_word_suffix"
        ):
            raise ValueError(f"{path} is not a byte-level tokenizer")
        pre_tokenizer = spec["pre_tokenizer"] or {}
        added_tokens = spec["added_tokens"]
        keeps_words_apart = (
            (
                pre_tokenizer.get("type"),
                pre_tokenizer.get("use_regex"),
                spec["normalizer"],
            )
            == ("ByteLevel", True, None)
            and all(token["special"] for token in added_tokens)
            and all(
                self._tokenizer.token_to_id(chr(code_point)) is not None
                for code_point in (*_PRINTABLE_BYTES, *_CODE_POINT_TO_BYTE)
            )
        )
        added_bytes = {token["id"]: token["content"].encode() for token in added_tokens}
        id_to_token = {
            token_id: token for token, token_id in self._tokenizer.get_vocab().items()
        }
        token_bytes = (
            added_bytes.get(i) or _token_to_bytes(id_to_token.get(i, ""))
            for i in range(max(id_to_token) + 1)
        )
        super().__init__(list(token_bytes), keeps_words_apart)

    def encode(self, segments: Sequence[str]) -> Tokens:
        # Set on every call because this flag is lost when the tokenizer is pickled for tasks.
        self._tokenizer.encode_special_tokens = True
        if not self.keeps_words_apart:
            return Tokens.of([self._ids([segment]) for segment in segments])
        # The tokenizer preserves every byte here, so segments can be encoded together and split by byte length.
        ids = np.concatenate(
            [self._ids(batch) for batch in batched(segments, _WORDS_PER_CALL)]
        )
        byte_offsets = lengths_to_offsets(
            pc.binary_length(pa.array(segments)).to_numpy()
        )
        return Tokens(
            ids, lengths_to_offsets(self.lengths[ids]).searchsorted(byte_offsets)
        )

    def _ids(self, segments: Sequence[str]) -> np.ndarray:
        # The fast batch API skips character offsets, and a batch of one stays on the task's single core.
        [encoding] = self._tokenizer.encode_batch_fast(
            [list(segments)], is_pretokenized=True, add_special_tokens=False
        )
        return np.array(encoding.ids, np.int32)


class PieceVocabulary(Vocabulary):
    """A SentencePiece tokenizer. The model adds the leading space itself."""

    def __init__(self, path: str) -> None:
        if os.path.getsize(path) > MAX_TOKENIZER_BYTES:
            raise ValueError(f"{path} is larger than {MAX_TOKENIZER_BYTES} bytes")
        self._model = model = SentencePieceProcessor(model_file=path)
        token_bytes = [
            (
                bytes.fromhex(piece[3:5])
                if model.is_byte(token_id)
                else piece.replace(_SPACE_MARK, " ").encode()
            )
            for token_id, piece in enumerate(map(model.id_to_piece, range(len(model))))
        ]
        super().__init__(
            token_bytes,
            keeps_words_apart=not any(
                b" " in token.lstrip(b" ") for token in token_bytes
            ),
        )

    def encode(self, segments: Sequence[str]) -> Tokens:
        encoded = self._model.encode(
            [segment[1:] for segment in segments], num_threads=1
        )
        return Tokens(
            np.fromiter(chain.from_iterable(encoded), np.int32),
            lengths_to_offsets(list(map(len, encoded))),
        )


class Encoder:
    """Tokenises texts with multiple vocabularies, caching token ids by word on each worker."""

    def __init__(self, vocabularies: Sequence[Vocabulary]) -> None:
        self._vocabularies = vocabularies
        self._memo: dict[str, tuple[bytes, ...]] = {}

    def encode(self, texts: pa.Array) -> list[Tokens]:
        """Return each vocabulary's exact token ids for every text with a leading space. Texts must be non-null."""
        data, text_offsets = unpack_arrays(_prepend_space(texts), np.uint8)
        is_boundary = np.zeros(len(data) + 1, bool)
        if all(vocabulary.keeps_words_apart for vocabulary in self._vocabularies):
            spaces = np.flatnonzero(data[:-1] == _SPACE_BYTE)
            is_boundary[spaces] = (
                data[spaces - 1] != _SPACE_BYTE
            ) & ~_IS_WHITESPACE_LEAD_BYTE[data[spaces + 1]]
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = pack_arrays(data, word_offsets).dictionary_encode()
        results = []
        encoded = self._recall(
            words.dictionary.cast(pa.string()).to_numpy(zero_copy_only=False)
        )
        for vocab_index in range(len(self._vocabularies)):
            packed = pa.array([ids[vocab_index] for ids in encoded], pa.large_binary())
            ids, token_offsets = unpack_arrays(packed.take(words.indices), np.int32)
            results.append(
                Tokens(ids, token_offsets[word_offsets.searchsorted(text_offsets)])
            )
        return results

    def _recall(self, words: np.ndarray) -> list[tuple[bytes, ...]]:
        encoded = list(map(self._memo.get, words))
        if cache_misses := [index for index, ids in enumerate(encoded) if ids is None]:
            new_words = words[cache_misses].tolist()
            new_ids = (
                pack_arrays(*vocabulary.encode(new_words)).to_numpy(False)
                for vocabulary in self._vocabularies
            )
            for index, word, ids in zip(cache_misses, new_words, zip(*new_ids)):
                encoded[index] = ids
                if len(self._memo) < MAX_CACHED_WORDS and len(word) <= MEMO_WORD_LENGTH:
                    self._memo[word] = ids
        return encoded


def load_vocabulary(path: str) -> Vocabulary:
    """Load a tokenizer from a SentencePiece ``.model`` file or a byte-level ``.json`` file."""
    return (
        PieceVocabulary(path) if path.endswith(".model") else ByteLevelVocabulary(path)
    )


def concat_by_offsets(values: pa.Array, offsets: np.ndarray) -> pa.Array:
    """Concatenate the large string or binary values between consecutive ``offsets`` without copying their bytes."""
    _, offsets_buffer, data = values.buffers()
    byte_offsets = np.frombuffer(offsets_buffer, np.int64)[values.offset + offsets]
    return pa.Array.from_buffers(
        values.type, len(offsets) - 1, [None, pa.py_buffer(byte_offsets), data]
    )


def _token_to_bytes(token: str) -> bytes:
    return token.translate(_CODE_POINT_TO_BYTE).encode("latin-1")


def _prepend_space(texts: pa.Array) -> pa.Array:
    empty, space = pa.array([b"", b" "], pa.large_binary())
    return pc.binary_join_element_wise(empty, texts.cast(pa.large_binary()), space)
