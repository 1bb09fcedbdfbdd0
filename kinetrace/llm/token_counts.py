"""Count tokens under a byte-level byte-pair encoding (BPE) without building token ids."""

import json
import os
import re
from collections.abc import Callable
from heapq import heapify, heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, octet_length
from tokenizers import Tokenizer, pre_tokenizers

from kinetrace.llm.batches import add_text_metrics
from kinetrace.llm.corpus import read_documents, text_or_empty

MAX_TOKENIZER_BYTES = 64 << 20
# Per-worker cache limits: the maximum number of words and the maximum word length in characters.
MEMO_WORDS, MEMO_WORD_LENGTH = 650_000, 40

# Unicode White_Space characters. No token crosses a boundary from non-whitespace to whitespace.
_WHITESPACE_CHARS = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_SPACED_WORD_PATTERN = re.compile(
    f"[{_WHITESPACE_CHARS}]*+[^{_WHITESPACE_CHARS}]+|[{_WHITESPACE_CHARS}]+"
)


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def load_tokenizer(path: str) -> Tokenizer:
    """Load a tokenizer with truncation and padding disabled, rejecting files too large to broadcast."""
    if os.path.getsize(path) > MAX_TOKENIZER_BYTES:
        raise ValueError(f"{path} is larger than {MAX_TOKENIZER_BYTES} bytes")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def count_after_merges(piece: str, ranks: dict[tuple[str, str], int]) -> int:
    """Count the tokens in ``piece`` after applying BPE merges, in O(n log n).

    The symbols form a linked list, and a heap yields the lowest-ranked adjacent pair, leftmost first
    on ties. Stale heap entries, whose symbols have changed since they were pushed, are skipped.
    """
    get_rank, num_symbols = ranks.get, len(piece)
    symbols = [*piece, None]
    prev_indices = list(range(-1, num_symbols))
    next_indices = list(range(1, num_symbols + 1))
    heap = [
        (rank, left)
        for left, rank in enumerate(map(get_rank, zip(piece, piece[1:])))
        if rank is not None
    ]
    heapify(heap)
    num_merges = 0
    while heap:
        rank, left = heappop(heap)
        right = next_indices[left]
        if symbols[left] is None or get_rank((symbols[left], symbols[right])) != rank:
            continue
        merged = symbols[left] = symbols[left] + symbols[right]
        symbols[right] = None
        prev_index = prev_indices[left]
        next_index = next_indices[right]
        next_indices[left], prev_indices[next_index] = next_index, left
        num_merges += 1
        if (rank := get_rank((symbols[prev_index], merged))) is not None:
            heappush(heap, (rank, prev_index))
        if (rank := get_rank((merged, symbols[next_index]))) is not None:
            heappush(heap, (rank, left))
    return num_symbols - num_merges


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add ``n_tokens``, the token count of the full text under the byte-level BPE in ``tokenizer_path``.

    Each special token in a text counts as one token, and none are added. Null and empty texts count as 0.
    An existing ``n_tokens`` column is replaced. Duplicate rows get equal counts, and an empty input returns no rows.
    No shuffle is needed: the merge ranks are broadcast, and each worker caches its per-word counts.
    """
    ranks, special_tokens = _read_merges(tokenizer_path)
    special_pattern = re.compile(
        "|".join(map(re.escape, sorted(special_tokens, key=len, reverse=True)))
        or r"\A(?!)"
    )
    # Workers reuse broadcast values across tasks, so the word and piece caches persist too.
    broadcast_state = docs.sparkSession.sparkContext.broadcast((ranks, {}, {}))

    def count_batch_tokens(texts: pa.Array) -> list[list[int]]:
        merge_ranks, word_cache, piece_cache = broadcast_state.value
        pre_tokenize = pre_tokenizers.ByteLevel(add_prefix_space=False).pre_tokenize_str

        def count_piece_tokens(piece: str) -> int:
            return count_after_merges(piece, merge_ranks)

        def count_word_tokens(word: str) -> int:
            return _sum_cached_counts(
                [piece for piece, _ in pre_tokenize(word)],
                piece_cache,
                count_piece_tokens,
            )

        def count_text_tokens(text: str) -> int:
            parts = special_pattern.split(text)
            num_regular_tokens = sum(
                _sum_cached_counts(
                    _SPACED_WORD_PATTERN.findall(part), word_cache, count_word_tokens
                )
                for part in parts
            )
            return num_regular_tokens + len(parts) - 1

        return [[count_text_tokens(text) for text in texts.to_pylist()]]

    return add_text_metrics(docs, count_batch_tokens, "n_tokens bigint")


def document_token_counts(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    limit: int = 1024,
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds a context length of ``limit`` tokens."""
    counts_df = count_tokens(
        read_documents(spark, data_dir),
        resolve_tokenizer_path("byte_bpe_50k.json", tokenizer_dir),
    )
    n_bytes = octet_length(text_or_empty()).cast("long").alias("n_bytes")
    return counts_df.select(
        "doc_id", n_bytes, "n_tokens", (col("n_tokens") > limit).alias("over_limit")
    )


def _sum_cached_counts(
    items: list[str], cache: dict[str, int], count_fn: Callable[[str], int]
) -> int:
    total = 0
    for item in items:
        count = cache.get(item)
        if count is None:
            count = count_fn(item)
            if len(cache) < MEMO_WORDS and len(item) <= MEMO_WORD_LENGTH:
                cache[item] = count
        total += count
    return total


def _read_merges(path: str) -> tuple[dict[tuple[str, str], int], list[str]]:
    """Read the merge ranks and special tokens from a byte-level BPE tokenizer file."""
    config = json.loads(load_tokenizer(path).to_str())
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    is_byte_level = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer["use_regex"]
        and not pre_tokenizer["add_prefix_space"]
    )
    if (
        not is_byte_level
        or config["normalizer"]
        or model["type"] != "BPE"
        or model["end_of_word_suffix"]
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE")
    ranks = {tuple(pair): rank for rank, pair in enumerate(model["merges"])}
    return ranks, [token["content"] for token in config["added_tokens"]]
