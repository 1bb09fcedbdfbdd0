"""Score texts with a hidden Markov language model trained on the corpus itself using Baum-Welch.

Texts are lower-cased (A-Z only), split on ASCII whitespace and terminated with an end token. The most
frequent words each get their own symbol. All other words share one rare symbol, whose probability is
split among them by their exact corpus counts, so a score is the probability of the actual word sequence.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    desc,
    explode,
    length,
    lit,
    log10,
    monotonically_increasing_id,
    octet_length,
    when,
)

from kinetrace.llm.batches import (
    Words,
    split_batches,
    lengths_to_offsets,
    offsets_to_parent_indices,
    pack_arrays,
    unpack_arrays,
)
from kinetrace.llm.corpus import in_fold, read_documents, text_or_empty
from kinetrace.llm.hidden_markov import (
    HmmParameters,
    expectation_step,
    log10_likelihoods,
)
from kinetrace.llm.scratch import materialise_and_clean_up, materialise
from kinetrace.operators.skew import salted_join
from kinetrace.session import broadcast_checked

# The end token is the empty string, which cannot collide with a real word.
_END, _RARE, _FIRST_WORD = 0, 1, 2
_SYMBOL_DTYPE = np.uint16
MAX_SYMBOLS = 1 << 16
# Longer words always map to the rare symbol, which bounds the size of the broadcast vocabulary.
_MAX_WORD_BYTES = 64
_WORD_SHARE = 0.02
_TEXT_BYTES = 6 << 20
_TRAINING_BYTES = 2 << 20
_SCORING_BYTES = 4 << 20


@dataclass(frozen=True)
class _Vocabulary:
    """Materialised ``counts`` for all words, the words that have their own symbol, and training totals."""

    counts: DataFrame
    words: list[str]
    symbol_counts: np.ndarray
    tokens: int
    distinct: int

    @property
    def smoothed(self) -> np.ndarray:
        """Symbol counts plus 0.5 for each word mapped to the symbol. The rare symbol includes one unseen word."""
        words_per_symbol = np.ones(len(self.symbol_counts))
        words_per_symbol[_RARE] = max(self.distinct - len(self.words), 1)
        return self.symbol_counts + words_per_symbol / 2


def score_with_hmm(
    docs: DataFrame,
    held_out: Column,
    states: int = 8,
    iterations: int | None = None,
    symbols: int = MAX_SYMBOLS,
    min_gain: float = 1e-3,
) -> DataFrame:
    """Fit the model on rows that are not ``held_out``, then score every row.

    Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (log10 probability under add-half unigrams) and ``score`` (under
    the HMM). Other columns are dropped. A null or empty text is scored as just the end token. With no
    training rows the model is uniform. Duplicate rows are each counted and scored, and empty input
    returns no rows.

    Training and scoring both run the HMM recursions over whole texts. Unless ``iterations`` is set,
    training stops when the relative improvement in log-likelihood is at most ``min_gain``.
    """
    if not _FIRST_WORD <= symbols <= MAX_SYMBOLS:
        raise ValueError(f"symbols must lie between {_FIRST_WORD} and {MAX_SYMBOLS}")
    texts = docs.select(
        docs["doc_id"].cast("long").alias("doc_id"),
        held_out.eqNullSafe(True).alias("held_out"),
        text_or_empty().alias("text"),
    )
    vocabulary = _count_words(texts, symbols)
    encoded = materialise(
        _encode(texts, vocabulary.words).withColumn(
            "row", monotonically_increasing_id()
        ),
        "symbols",
    )
    # Sort so that the HMM recursions process texts of similar length in the same batch.
    train_df = (
        encoded.where("NOT held_out")
        .select("symbols")
        .sortWithinPartitions(length("symbols"))
    )
    model = _baum_welch(train_df, vocabulary.smoothed, states, iterations, min_gain)

    scored = _score_symbols(encoded, model, vocabulary).join(
        _score_rare_words(encoded, vocabulary), "row", "left"
    )
    scored = scored.fillna(0, ["n_rare", "rare_known", "rare_mass"])
    log_normaliser = math.log10(vocabulary.tokens + 0.5 * (vocabulary.distinct + 1))
    rare_word_log_prob = col("rare_mass") - col("n_rare") * math.log10(
        vocabulary.smoothed[_RARE]
    )
    return scored.select(
        "doc_id",
        "held_out",
        "n_tokens",
        (col("known") + col("rare_known")).alias("n_known"),
        lit(vocabulary.tokens).cast("long").alias("train_tokens"),
        (col("mass") + col("rare_mass") - col("n_tokens") * log_normaliser).alias(
            "base_score"
        ),
        (col("likelihood") + rare_word_log_prob).alias("score"),
    )


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability, with one of five folds ``held_out`` from training."""
    return materialise_and_clean_up(
        lambda: score_with_hmm(read_documents(spark, data_dir), in_fold(1, 5)),
        "likelihoods",
    )


def _count_words(texts: DataFrame, symbols: int) -> _Vocabulary:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches, "text", _TEXT_BYTES):
            words = Words.of(pc.ascii_lower(chunk["text"]))
            is_train = ~chunk["held_out"].to_numpy(zero_copy_only=False)
            train_counts = np.bincount(
                words.codes[is_train[offsets_to_parent_indices(words.offsets)]],
                minlength=len(words.vocabulary),
            )
            yield pa.record_batch(
                {
                    "word": words.vocabulary,
                    "trained": train_counts,
                    "count": np.bincount(words.codes),
                }
            )
            end_token = pa.array([""], words.vocabulary.type)
            yield pa.record_batch(
                {"word": end_token, "trained": [is_train.sum()], "count": [len(chunk)]}
            )

    partial_counts = texts.mapInArrow(
        count_partition, "word string, trained bigint, count bigint"
    )
    counts = materialise(
        partial_counts.groupBy("word").agg(
            *(F.sum(name).alias(name) for name in ("trained", "count"))
        ),
        "words",
    )
    train_words = counts.where("trained > 0")
    totals = train_words.agg(
        F.sum("trained"), F.count("*"), F.sum(when(col("word") == "", col("trained")))
    ).first()
    n_tokens, n_distinct, n_end_tokens = (total or 0 for total in totals)
    eligible = train_words.where(octet_length("word").between(1, _MAX_WORD_BYTES))
    top_words = (
        eligible.orderBy(desc("trained"), "word").limit(symbols - _FIRST_WORD).toArrow()
    )
    word_counts = top_words["trained"].to_numpy()
    symbol_counts = np.concatenate(
        [[n_end_tokens, n_tokens - n_end_tokens - word_counts.sum()], word_counts]
    )
    return _Vocabulary(
        counts, top_words["word"].to_pylist(), symbol_counts, n_tokens, n_distinct
    )


def _encode(texts: DataFrame, top_words: list[str]) -> DataFrame:
    """Encode each text as packed ``symbols``, listing the words mapped to the rare symbol in ``rare``."""
    broadcast_vocab = texts.sparkSession.sparkContext.broadcast(
        pa.array(top_words, pa.string())
    )

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches, "text", _TEXT_BYTES):
            words = Words.of(pc.ascii_lower(chunk["text"]))
            vocab_indices = (
                pc.index_in(words.vocabulary, broadcast_vocab.value)
                .fill_null(_RARE - _FIRST_WORD)
                .to_numpy()
            )
            symbols = (vocab_indices + _FIRST_WORD).astype(_SYMBOL_DTYPE)[words.codes]
            is_rare = symbols == _RARE
            rare_offsets = lengths_to_offsets(is_rare)[words.offsets].astype(np.int32)
            rare_words = pa.ListArray.from_arrays(
                rare_offsets, words.vocabulary.take(words.codes[is_rare])
            )
            packed_symbols = pack_arrays(
                np.insert(symbols, words.offsets[1:], _END),
                words.offsets + np.arange(len(chunk) + 1),
            )
            yield chunk.drop_columns("text").append_column(
                "symbols", packed_symbols
            ).append_column("rare", rare_words)

    return texts.mapInArrow(
        encode_partition,
        "doc_id bigint, held_out boolean, symbols binary, rare array<string>",
    )


def _baum_welch(
    train_df: DataFrame,
    smoothed_counts: np.ndarray,
    states: int,
    iterations: int | None,
    min_gain: float,
) -> HmmParameters:
    unigram = smoothed_counts / smoothed_counts.sum()
    init_counts = partial(_initialise_counts, symbol_count=len(unigram), states=states)
    counts, _ = _sum_counts(
        train_df, lambda *batch: (init_counts(*batch), 0.0), len(unigram), states
    )
    prev_log_likelihood = -math.inf
    for _ in islice(repeat(None), iterations):
        with broadcast_checked(
            train_df.sparkSession, _maximise(counts, unigram), "The model"
        ) as model:
            counts, log_likelihood = _sum_counts(
                train_df,
                lambda *batch: expectation_step(model(), *batch),
                len(unigram),
                states,
            )
        if (
            iterations is None
            and log_likelihood - prev_log_likelihood <= min_gain * abs(log_likelihood)
        ):
            break
        prev_log_likelihood = log_likelihood
    return _maximise(counts, unigram)


def _initialise_counts(
    symbols: np.ndarray, offsets: np.ndarray, symbol_count: int, states: int
) -> HmmParameters:
    """Build initial counts that break the symmetry between states, so that a few iterations suffice.

    States are assigned mainly by each text's most frequent word, which separates languages and genres.
    A per-word assignment is mixed in with a small weight so that the model can still learn word order.
    """
    text_top_symbols = np.array(
        [_most_frequent_word(text) for text in np.split(symbols, offsets[1:-1])]
    )[offsets_to_parent_indices(offsets)]
    symbol_ids = symbols.astype(np.intp)

    def count_assignments(state_ids: np.ndarray) -> HmmParameters:
        transitions = np.bincount(
            state_ids[:-1] * states + state_ids[1:], minlength=states**2
        )
        emissions = np.bincount(
            symbol_ids * states + state_ids, minlength=symbol_count * states
        )
        starts = np.bincount(state_ids[offsets[:-1]], minlength=states)
        return HmmParameters(
            starts, transitions.reshape(-1, states), emissions.reshape(-1, states)
        )

    count_pairs = zip(
        count_assignments(text_top_symbols % states),
        count_assignments(symbol_ids % states),
    )
    return HmmParameters(
        *(
            by_text + _WORD_SHARE * (by_word - by_text)
            for by_text, by_word in count_pairs
        )
    )


def _most_frequent_word(symbols: np.ndarray) -> int:
    values, counts = np.unique(symbols[symbols != _RARE], return_counts=True)
    return int(values[counts.argmax()])


def _sum_counts(
    train_df: DataFrame,
    count: Callable[..., tuple[HmmParameters, float]],
    symbols: int,
    states: int,
) -> tuple[HmmParameters, float]:
    """Sum counts and log-likelihoods into one stacked matrix per partition, then aggregate by matrix row."""
    shape = (2 + states + symbols, states)
    columns = [f"state_{state}" for state in range(states)]

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stacked = np.zeros(shape)
        for chunk in split_batches(batches, "symbols", _TRAINING_BYTES):
            counts, log_likelihood = count(
                *unpack_arrays(chunk["symbols"], _SYMBOL_DTYPE)
            )
            stacked[:-1] += np.vstack(counts)
            stacked[-1, 0] += log_likelihood
        nonzero_rows = np.flatnonzero(stacked.any(axis=1))
        yield pa.record_batch(
            [nonzero_rows, *stacked[nonzero_rows].T], ["line", *columns]
        )

    partial_counts = train_df.mapInArrow(
        count_partition,
        ", ".join(["line bigint", *(f"{name} double" for name in columns)]),
    )
    row_indices, *sums = (
        column.to_numpy()
        for column in partial_counts.groupBy("line").sum(*columns).toArrow().columns
    )
    totals = np.zeros(shape)
    totals[row_indices] = np.column_stack(sums)
    return (
        HmmParameters(totals[0], totals[1 : 1 + states], totals[1 + states : -1]),
        totals[-1, 0],
    )


def _maximise(counts: HmmParameters, unigram: np.ndarray) -> HmmParameters:
    """Normalise counts into probabilities (the M-step).

    Each state's emissions are smoothed towards the unigram distribution, with one pseudo-count per observed symbol.
    """
    start = counts.start + 0.5
    transition = counts.transition + 0.5
    emission = counts.emission + np.outer(
        unigram, 1 + np.minimum(counts.emission, 1).sum(axis=0)
    )
    return HmmParameters(
        start / start.sum(),
        transition / transition.sum(axis=1, keepdims=True),
        emission / emission.sum(axis=0),
    )


def _score_symbols(
    encoded: DataFrame, model: HmmParameters, vocabulary: _Vocabulary
) -> DataFrame:
    """Compute the log10 ``likelihood`` of each text's symbols, and unigram sums over its non-rare symbols."""
    known_mask = vocabulary.symbol_counts > 0
    log_counts = np.log10(vocabulary.symbol_counts + 0.5)
    known_mask[_RARE] = log_counts[_RARE] = 0
    broadcast_model = encoded.sparkSession.sparkContext.broadcast(
        (known_mask, log_counts, *model)
    )

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        is_known, log_count, *parameters = broadcast_model.value
        for chunk in split_batches(batches, "symbols", _SCORING_BYTES):
            symbols, offsets = unpack_arrays(chunk["symbols"], _SYMBOL_DTYPE)
            yield pa.record_batch(
                {
                    **{name: chunk[name] for name in ("row", "doc_id", "held_out")},
                    "n_tokens": np.diff(offsets),
                    "known": np.add.reduceat(
                        is_known[symbols], offsets[:-1], dtype=np.int64
                    ),
                    "mass": np.add.reduceat(log_count[symbols], offsets[:-1]),
                    "likelihood": log10_likelihoods(
                        HmmParameters(*parameters), symbols, offsets
                    ),
                }
            )

    score_schema = "n_tokens bigint, known bigint, mass double, likelihood double"
    return encoded.drop("rare").mapInArrow(
        score_partition, f"row bigint, doc_id bigint, held_out boolean, {score_schema}"
    )


def _score_rare_words(encoded: DataFrame, vocabulary: _Vocabulary) -> DataFrame:
    """Compute unigram sums over each text's rare words using a join, as their counts are too large to broadcast."""
    rare_words = encoded.select("row", explode("rare").alias("word"))
    counts = vocabulary.counts
    # The join key can be skewed: a "rare" word may be frequent in held-out texts, or just too long for a symbol.
    key_counts = counts.where(
        f"trained <= {vocabulary.symbol_counts[-1]} OR octet_length(word) > {_MAX_WORD_BYTES}"
    )
    joined = salted_join(
        rare_words, counts.select("word", "trained"), ["word"], "row", sizes=key_counts
    )
    return joined.groupBy("row").agg(
        F.count("*").alias("n_rare"),
        count_if(col("trained") > 0).alias("rare_known"),
        F.sum(log10(col("trained") + 0.5)).alias("rare_mass"),
    )
