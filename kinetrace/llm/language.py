"""Language identification using multinomial naive Bayes over hashed character n-grams."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from kinetrace.llm.batches import add_text_metrics, split_batches, lengths_to_offsets
from kinetrace.llm.corpus import in_fold, read_documents, text_or_empty
from kinetrace.operators.frames import collect_bounded

UNDETERMINED = "und"
# Limit on languages times hash buckets; caps the broadcast log-probability matrix at 128 MB.
MAX_MODEL_CELLS = 1 << 25

_CHUNK_BYTES = 1 << 18
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class LanguageModel:
    """Log priors and a log-probability matrix with one row per language and one column per hash bucket."""

    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray
    longest: int

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add ``lang_pred``, the most likely language of the full text, and ``score``, its posterior probability.

        Ties go to the language that sorts first. Null texts and texts without letters get ``und``
        and a score of 0, as do all texts if the model has no languages. Existing columns with these
        names are overwritten. Duplicate rows get identical results, and empty input returns no rows.
        """
        labels = np.array([*self.languages, UNDETERMINED], object)
        log_priors = self.log_priors
        max_ngram = self.longest
        broadcast_log_probs = docs.sparkSession.sparkContext.broadcast(
            self.log_probabilities
        )

        def predict(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
            label_indices = np.full(len(texts), -1)
            posterior = np.zeros(len(texts))
            has_letter = _has_letter(texts)
            if len(log_priors) and has_letter.any():
                log_joint = log_priors + _log_likelihoods(
                    texts.filter(has_letter), broadcast_log_probs.value, max_ngram
                )
                label_indices[has_letter] = log_joint.argmax(axis=1)
                posterior[has_letter] = 1 / np.exp(
                    log_joint - log_joint.max(axis=1, keepdims=True)
                ).sum(axis=1)
            return labels[label_indices], posterior

        return add_text_metrics(
            docs, predict, "lang_pred string, score double", _CHUNK_BYTES
        )


def fit_language_model(
    docs: DataFrame, max_ngram: int = 3, hash_bits: int = 17, smoothing: float = 0.1
) -> LanguageModel:
    """Fit a model on n-grams of 1 to ``max_ngram`` characters from texts with a ``lang`` and at least one letter.

    Counts are pre-aggregated per task, so the shuffle has one row per task, language and non-empty bucket.
    Raises an error if the model would exceed ``MAX_MODEL_CELLS``; reduce ``hash_bits`` to allow more languages.
    """
    labelled = docs.where(col("lang").isNotNull()).select(
        col("lang").cast("string"), text_or_empty().alias("text")
    )
    language_rows = collect_bounded(
        labelled.select("lang").distinct(), MAX_MODEL_CELLS >> hash_bits, "languages"
    )
    languages = pa.array(sorted(row.lang for row in language_rows), pa.string())
    n_buckets = 1 << hash_bits

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The extra column after the last bucket holds the document count.
        partial_counts = np.zeros((len(languages), n_buckets + 1), np.int64)
        for batch in batches:
            batch = batch.filter(_has_letter(batch["text"]))
            language_ids = pc.index_in(batch["lang"], languages).to_numpy()
            for language_id in np.unique(language_ids):
                for chunk in split_batches(
                    [batch.filter(language_ids == language_id)], "text", _CHUNK_BYTES
                ):
                    partial_counts[language_id, n_buckets] += len(chunk)
                    for bucket_ids, _ in hash_ngrams(
                        chunk["text"], max_ngram, hash_bits
                    ):
                        partial_counts[language_id, :n_buckets] += np.bincount(
                            bucket_ids, minlength=n_buckets
                        )[:n_buckets]
        nonzero_cells = np.flatnonzero(partial_counts)
        yield pa.record_batch(
            {"cell": nonzero_cells, "count": partial_counts.ravel()[nonzero_cells]}
        )

    cell_counts = (
        labelled.mapInArrow(count_ngrams, "cell bigint, count bigint")
        .groupBy("cell")
        .sum("count")
        .toArrow()
    )
    totals = np.zeros((len(languages), n_buckets + 1))
    totals.ravel()[cell_counts[0].to_numpy()] = cell_counts[1].to_numpy()
    has_docs = totals[:, n_buckets] > 0
    doc_counts = totals[has_docs, n_buckets]
    ngram_counts = totals[has_docs, :n_buckets]
    log_probs = np.log(
        (ngram_counts + smoothing)
        / (ngram_counts.sum(axis=1, keepdims=True) + smoothing * n_buckets)
    )
    # Ignore n-grams unseen in training: they carry no signal and would bias predictions towards the rarest language.
    log_probs[:, ngram_counts.sum(axis=0) == 0] = 0
    padded_log_probs = np.pad(log_probs, ((0, 0), (0, 1))).astype(np.float32)
    return LanguageModel(
        languages.filter(has_docs).to_pylist(),
        np.log(doc_counts / doc_counts.sum()),
        padded_log_probs,
        max_ngram,
    )


def hash_ngrams(
    texts: pa.Array, max_ngram: int, hash_bits: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hash the n-grams of lower-cased, space-padded texts, yielding CSR-style bucket ids and row starts for each n.

    There is one entry per character. N-grams that overrun their text get the sentinel bucket 2 ** ``hash_bits``.
    """
    padded = [f" {text} " for text in pc.utf8_lower(texts).to_pylist()]
    offsets = lengths_to_offsets([len(text) for text in padded])
    n_chars = offsets[-1]
    code_points = np.frombuffer(
        ("".join(padded) + " " * max_ngram).encode("utf-32-le"), np.uint32
    )
    hashes = np.zeros(n_chars, np.uint32)
    for char_offset in range(max_ngram):
        hashes ^= hashes >> 15
        hashes += code_points[char_offset : n_chars + char_offset]
        hashes *= _HASH_MULTIPLIER
        bucket_ids = (hashes >> (32 - hash_bits)).astype(np.intp)
        for offset_from_end in range(1, char_offset + 1):
            bucket_ids[np.maximum(offsets[1:] - offset_from_end, offsets[:-1])] = (
                1 << hash_bits
            )
        yield bucket_ids, offsets[:-1]


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document. The third marked ``held_out`` is excluded from training."""
    docs = read_documents(spark, data_dir).withColumn("held_out", in_fold(1, 3))
    model = fit_language_model(docs.where(~col("held_out")))
    return model.identify(docs).select("doc_id", "held_out", "lang_pred", "score")


def _has_letter(texts: pa.Array) -> np.ndarray:
    return pc.match_substring_regex(texts, r"\pL").to_numpy(zero_copy_only=False)


def _log_likelihoods(
    texts: pa.Array, log_probs: np.ndarray, max_ngram: int
) -> np.ndarray:
    """Multiply the sparse n-gram counts by ``log_probs``, giving one row per text and one column per language."""
    totals = np.zeros((len(texts), len(log_probs)))
    for bucket_ids, row_starts in hash_ngrams(
        texts, max_ngram, log_probs.shape[1].bit_length() - 1
    ):
        for language_id, weights in enumerate(log_probs):
            totals[:, language_id] += np.add.reduceat(
                weights.take(bucket_ids), row_starts, dtype=np.float64
            )
    return totals
