"""Align the output of two tokenizers, A and B, on the same text, for cross-vocabulary distillation.

Every byte offset at which both sides end a token closes a *group*, and the two tokens that end there form a
*link*. Texts are tokenised in full. An *anchor* is an offset at which both sides, verified by their byte
counts, start a space-marked token. Anchors split a text into windows of about one word. A window's groups
depend only on its token ids, so they are computed once and cached.
"""

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, sha2, when

from kinetrace.llm.batches import (
    chunk_ranges,
    split_batches,
    lengths_to_offsets,
    pack_arrays,
    unpack_arrays,
)
from kinetrace.llm.corpus import read_documents, text_or_empty, expand_struct
from kinetrace.llm.scratch import materialise_and_clean_up, materialise
from kinetrace.llm.token_counts import resolve_tokenizer_path
from kinetrace.llm.vocabularies import (
    Encoder,
    Tokens,
    Vocabulary,
    concat_by_offsets,
    load_vocabulary,
)
from kinetrace.session import broadcast_checked, changed_settings

# Per-worker cache limits: the maximum number of windows and the maximum key size in bytes.
MEMO_WINDOWS, MEMO_KEY_BYTES = 100_000, 96

_TEXT_BYTES = _LINKS_AT_ONCE = 1 << 20
# A row holds thousands of ids, so default-sized batches would take hundreds of megabytes.
_SMALL_BATCH_CONF = {
    "spark.sql.parquet.columnarReaderBatchSize": 256,
    "spark.sql.execution.arrow.maxBytesPerBatch": 4 << 20,
}
# No token id encodes to these bytes, so they can separate the two id sequences in a cache key.
_KEY_SEPARATOR = b"\xff" * 4
# Delimiter after an id in serialised groups: within a side, after side A, after side B, and at the end of a text.
_DELIMITERS = (",", "|", ";", "")


class Alignment(NamedTuple):
    """Alignment groups for a batch of texts. ``sizes`` has one row per group: its A token, B token and byte counts."""

    sides: tuple[Tokens, Tokens]
    sizes: np.ndarray
    offsets: np.ndarray

    def ids(self, side: int) -> pa.Array:
        """Return one side's token ids for each text."""
        return _to_list_array(*self.sides[side])

    def ends(self, size_column: int) -> pa.Array:
        """Return each text's group end offsets, in A tokens (0), B tokens (1) or bytes (2)."""
        cumulative_sizes = lengths_to_offsets(self.sizes[:, size_column])
        return _to_list_array(
            cumulative_sizes[1:]
            - cumulative_sizes[self.offsets[:-1]].repeat(np.diff(self.offsets)),
            self.offsets,
        )

    def linked(self, side: int) -> pa.Array:
        """Return one side's token id for every link in each text."""
        return _to_list_array(
            self.sides[side].ids[self.sizes[:, side].cumsum() - 1], self.offsets
        )

    def written(self, id_strings: pa.Array) -> pa.Array:
        """Serialise each text's groups as ``a1,a2|b1;a3|b2,b3``. ``id_strings`` holds every id and delimiter pair."""
        run_lengths = self.sizes[:, :2].ravel()
        is_b = np.tile([False, True], len(self.sizes)).repeat(run_lengths)
        codes = np.empty(len(is_b), np.int32)
        codes[~is_b], codes[is_b] = (len(_DELIMITERS) * side.ids for side in self.sides)
        run_ends = run_lengths.cumsum() - 1
        codes[run_ends[::2]] += _DELIMITERS.index("|")
        codes[run_ends[1::2]] += _DELIMITERS.index(";")
        text_offsets = sum(side.offsets for side in self.sides)
        codes[text_offsets[1:][np.diff(text_offsets) > 0] - 1] += 1
        return concat_by_offsets(id_strings.take(codes), text_offsets).cast(pa.string())


class Aligner:
    """Token aligner for two vocabularies, with a per-worker cache of aligned windows."""

    def __init__(self, a_vocabulary: Vocabulary, b_vocabulary: Vocabulary) -> None:
        self.vocabularies = a_vocabulary, b_vocabulary
        self.encoder = Encoder(self.vocabularies)
        self.memo: dict[bytes, bytes] = {}
        ids = range(max(len(a_vocabulary.lengths), len(b_vocabulary.lengths)))
        self.numerals = pa.array(
            [f"{token_id}{delimiter}" for token_id in ids for delimiter in _DELIMITERS],
            pa.large_string(),
        )

    def align(self, texts: pa.Array) -> Alignment:
        """Align non-null ``texts``. A text has no groups if it is empty or either tokenizer fails to round-trip it."""
        sides, is_valid = (
            self.encoder.encode(texts),
            pc.binary_length(texts).to_numpy() > 0,
        )
        for vocabulary, side in zip(self.vocabularies, sides):
            is_valid &= vocabulary.spells(side, texts)
        sides = tuple(side.emptied_unless(is_valid) for side in sides)
        windows = self.cut_at_anchors(sides)
        sizes, window_offsets = unpack_arrays(self._recall(windows), np.int32)
        return Alignment(
            sides,
            sizes.reshape(-1, 3),
            window_offsets[windows[0].offsets.searchsorted(sides[0].offsets)] // 3,
        )

    def cut_at_anchors(self, sides: Sequence[Tokens]) -> list[Tokens]:
        """Split both sides into windows at the anchors. Every text starts with a space, and so with an anchor."""
        marked_indices, byte_starts = [], []
        for vocabulary, side in zip(self.vocabularies, sides):
            marked_indices.append(np.flatnonzero(vocabulary.is_space_marked[side.ids]))
            byte_starts.append(
                lengths_to_offsets(vocabulary.lengths[side.ids])[marked_indices[-1]]
            )
        _, *anchor_indices = np.intersect1d(
            *byte_starts, assume_unique=True, return_indices=True
        )
        return [
            Tokens(side.ids, np.append(marked[anchors], len(side.ids)))
            for side, marked, anchors in zip(sides, marked_indices, anchor_indices)
        ]

    def _recall(self, windows: Sequence[Tokens]) -> pa.Array:
        """Return the packed group sizes of each window, aligning only the distinct cache misses."""
        keys = pc.binary_join_element_wise(
            *(pack_arrays(*side) for side in windows), _KEY_SEPARATOR
        ).dictionary_encode()
        distinct_keys = keys.dictionary.to_numpy(zero_copy_only=False)
        packed_sizes = list(map(self.memo.get, distinct_keys))
        if miss_indices := [i for i, sizes in enumerate(packed_sizes) if sizes is None]:
            key_to_window = np.empty(len(distinct_keys), np.int64)
            key_to_window[keys.indices.to_numpy()] = np.arange(len(keys))
            for i, sizes in zip(
                miss_indices,
                self._align_windows(
                    [side.take(key_to_window[miss_indices]) for side in windows]
                ),
            ):
                packed_sizes[i] = sizes
                if (
                    len(self.memo) < MEMO_WINDOWS
                    and len(distinct_keys[i]) <= MEMO_KEY_BYTES
                ):
                    self.memo[distinct_keys[i]] = sizes
        return pa.array(packed_sizes, pa.large_binary()).take(keys.indices)

    def _align_windows(self, windows: Sequence[Tokens]) -> np.ndarray:
        byte_ends = (
            vocabulary.lengths[side.ids].cumsum()
            for vocabulary, side in zip(self.vocabularies, windows)
        )
        common_ends, last_a, last_b = np.intersect1d(
            *byte_ends, assume_unique=True, return_indices=True
        )
        sizes = np.diff(
            np.column_stack([last_a + 1, last_b + 1, common_ends]), axis=0, prepend=0
        ).astype(np.int32)
        return pack_arrays(
            sizes.ravel(), 3 * last_a.searchsorted(windows[0].offsets)
        ).to_numpy(zero_copy_only=False)


_COLUMNS: dict[str, tuple[str, Callable[[Alignment, Aligner], object]]] = {
    "n_a": ("bigint", lambda alignment, _: np.diff(alignment.sides[0].offsets)),
    "n_b": ("bigint", lambda alignment, _: np.diff(alignment.sides[1].offsets)),
    "n_groups": ("bigint", lambda alignment, _: np.diff(alignment.offsets)),
    "a_ids": ("array<int>", lambda alignment, _: alignment.ids(0)),
    "b_ids": ("array<int>", lambda alignment, _: alignment.ids(1)),
    "a_ends": ("array<int>", lambda alignment, _: alignment.ends(0)),
    "b_ends": ("array<int>", lambda alignment, _: alignment.ends(1)),
    "byte_ends": ("array<int>", lambda alignment, _: alignment.ends(2)),
    "a_linked": ("array<int>", lambda alignment, _: alignment.linked(0)),
    "b_linked": ("array<int>", lambda alignment, _: alignment.linked(1)),
    "groups": (
        "string",
        lambda alignment, aligner: alignment.written(aligner.numerals),
    ),
}


def align_tokens(
    docs: DataFrame, a_path: str, b_path: str, columns: Sequence[str] = tuple(_COLUMNS)
) -> DataFrame:
    """Return ``doc_id`` and the alignment of the space-prefixed text for each row of ``docs``, without a shuffle.

    - ``a_ids``, ``b_ids``: the token ids. ``n_a``, ``n_b`` and ``n_groups`` are the token and group counts.
    - ``a_ends``, ``b_ends``, ``byte_ends``: the end offset of each group, in tokens and in bytes.
    - ``a_linked``, ``b_linked``: the two token ids of each link.
    - ``groups``: the ids serialised as ``a1,a2|b1;a3|b2,b3``.

    Spark cannot prune the output columns of a Python function, so pass only the required ``columns``. Other
    input columns are dropped. A text has no tokens if it is null or empty, or if a tokenizer changes its bytes.
    Duplicate rows and rows with a null id are aligned like any other, and an empty input returns no rows.
    """
    # Workers reuse broadcast values across tasks, so the window cache persists too.
    pickled_aligner = cloudpickle.dumps(
        Aligner(load_vocabulary(a_path), load_vocabulary(b_path))
    )
    broadcast_state = docs.sparkSession.sparkContext.broadcast(
        {"packed": pickled_aligner}
    )

    def align_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if "aligner" not in broadcast_state.value:
            broadcast_state.value["aligner"] = cloudpickle.loads(
                broadcast_state.value["packed"]
            )
        aligner = broadcast_state.value["aligner"]
        for chunk in split_batches(batches, "text", _TEXT_BYTES):
            alignment = aligner.align(chunk["text"])
            values = [_COLUMNS[name][1](alignment, aligner) for name in columns]
            yield pa.record_batch([chunk["doc_id"], *values], ["doc_id", *columns])

    texts_df = docs.select(
        docs["doc_id"].cast("long").alias("doc_id"), text_or_empty().alias("text")
    )
    return texts_df.mapInArrow(
        align_batches,
        ", ".join(
            ["doc_id bigint", *(f"{name} {_COLUMNS[name][0]}" for name in columns)]
        ),
    )


def count_links(aligned_df: DataFrame) -> DataFrame:
    """Count the links per token pair across all rows, returning ``a_id``, ``b_id``, ``count`` and ``is_best``.

    ``is_best`` marks the most frequent pairs for each B id, including ties. When two tokens end at the same
    offset, one is a suffix of the other, so the vocabularies bound the result size regardless of the corpus.
    """

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for keys, _ in _iter_link_keys(batch["a_linked"], batch["b_linked"]):
                yield pa.record_batch(
                    pc.value_counts(keys).flatten(), ["pair", "count"]
                )

    grouped_counts = (
        aligned_df.select("a_linked", "b_linked")
        .mapInArrow(count_pairs, "pair bigint, count bigint")
        .groupBy("pair")
    )
    counts_df = grouped_counts.agg(F.sum("count").alias("count")).selectExpr(
        "int(shiftright(pair, 32)) AS a_id", "int(pair & 4294967295) AS b_id", "count"
    )
    return counts_df.withColumn(
        "is_best", col("count") == F.max("count").over(Window.partitionBy("b_id"))
    )


def score_links(aligned_df: DataFrame, counts_df: DataFrame) -> DataFrame:
    """Add link frequency metrics to each row: ``n_links``, ``n_best`` (links marked ``is_best``) and ``count_sum``.

    ``counts_df`` is the output of ``count_links``, possibly for another corpus. Missing pairs count as 0.
    """
    counts_table = counts_df.selectExpr(
        "shiftleft(bigint(a_id), 32) + b_id", "bigint(is_best)", "count"
    ).toArrow()
    get_link_counts = broadcast_checked(
        aligned_df.sparkSession,
        [column.to_numpy() for column in counts_table.columns],
        "The link counts",
    )

    def score_batch(a_linked: pa.Array, b_linked: pa.Array) -> pa.Array:
        (pair_keys, *metrics), sums = get_link_counts(), [np.empty((3, 0), np.int64)]
        for keys, offsets in _iter_link_keys(a_linked, b_linked):
            indices = (
                pc.index_in(keys, pa.array(pair_keys))
                .fill_null(len(pair_keys))
                .to_numpy()
            )
            prefix_sums = (
                lengths_to_offsets(np.append(metric, 0)[indices])[offsets]
                for metric in metrics
            )
            sums.append(np.diff([offsets, *prefix_sums]))
        return pa.StructArray.from_arrays(
            list(np.hstack(sums)), ["n_links", "n_best", "count_sum"]
        )

    score_udf = arrow_udf(
        score_batch, "n_links bigint, n_best bigint, count_sum bigint"
    )
    return expand_struct(aligned_df, score_udf("a_linked", "b_linked"))


def document_alignments(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Align each document's byte-level and SentencePiece tokens, and score its links by corpus frequency."""

    def build() -> DataFrame:
        required_columns = ("n_a", "n_b", "n_groups", "a_linked", "b_linked", "groups")
        aligned_df = _align_corpus(spark, data_dir, tokenizer_dir, required_columns)
        digest = when(col("n_groups") > 0, sha2("groups", 256)).otherwise("")
        links_df = materialise(
            aligned_df.withColumn("groups_sha256", digest).drop("groups"), "token-links"
        )
        return score_links(links_df, count_links(links_df)).select(
            "doc_id",
            "n_a",
            "n_b",
            "n_groups",
            "n_links",
            "n_best",
            "count_sum",
            "groups_sha256",
        )

    with changed_settings(spark, _SMALL_BATCH_CONF):
        return materialise_and_clean_up(build, "token-alignments")


def vocabulary_mapping(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count how often each pair of byte-level and SentencePiece tokens ends at the same offset in the corpus."""
    return count_links(
        _align_corpus(spark, data_dir, tokenizer_dir, ("a_linked", "b_linked"))
    )


def _align_corpus(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None,
    columns: Sequence[str],
) -> DataFrame:
    paths = (
        resolve_tokenizer_path(name, tokenizer_dir)
        for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")
    )
    return align_tokens(read_documents(spark, data_dir), *paths, columns)


def _iter_link_keys(
    a_linked: pa.Array, b_linked: pa.Array
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the link keys (both token ids packed into an int64) and row offsets for each chunk of rows."""
    sizes = pc.list_value_length(a_linked).to_numpy()
    for row_range in chunk_ranges(sizes, _LINKS_AT_ONCE):
        a_ids, b_ids = (
            side[row_range].flatten().to_numpy() for side in (a_linked, b_linked)
        )
        yield a_ids.astype(np.int64) << 32 | b_ids, lengths_to_offsets(sizes[row_range])


def _to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        offsets.astype(np.int32), values.astype(np.int32, copy=False)
    )
