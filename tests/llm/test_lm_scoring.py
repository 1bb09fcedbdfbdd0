"""Test the HMM recursions against brute-force path enumeration, and the fitted model against a unigram baseline."""

import math
import random
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from kinetrace.llm import lm_scoring
from kinetrace.llm.batches import lengths_to_offsets
from kinetrace.llm.hidden_markov import (
    HmmParameters,
    expectation_step,
    log10_likelihoods,
)
from kinetrace.llm.lm_scoring import score_with_hmm
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    collect_sorted_by_id,
    make_corpus_df,
    generate_prose,
    lower_ascii,
    split_words,
    with_extra_columns,
)


def reference_unigram_scores(texts, held_out):
    """Return the token count, known token count, training token count and add-half smoothed score for each text."""
    tokens = [[*split_words(lower_ascii(text)), None] for text in texts]
    counts = Counter(
        token
        for doc_tokens, is_held_out in zip(tokens, held_out)
        if not is_held_out
        for token in doc_tokens
    )
    total = counts.total()
    smoothed_total = total + 0.5 * (len(counts) + 1)
    scores = [
        sum(math.log10((counts[token] + 0.5) / smoothed_total) for token in doc_tokens)
        for doc_tokens in tokens
    ]
    return [
        (len(doc_tokens), sum(token in counts for token in doc_tokens), total, score)
        for doc_tokens, score in zip(tokens, scores)
    ]


def test_forward_backward_matches_path_enumeration():
    rng = np.random.default_rng(12)
    model = HmmParameters(
        rng.dirichlet(np.ones(3)),
        rng.dirichlet(np.ones(3), 3),
        rng.dirichlet(np.ones(4), 3).T,
    )
    sequences = [[1, 3], [0], [2, 2, 1, 0, 3], [3, 1], [0, 1, 2]]
    counts = HmmParameters(*map(np.zeros_like, model))
    likelihoods = []
    for symbols in sequences:
        paths = list(product(range(3), repeat=len(symbols)))
        weights = [
            model.start[path[0]]
            * math.prod(model.transition[step] for step in pairwise(path))
            * model.emission[symbols, path].prod()
            for path in paths
        ]
        likelihoods.append(math.log10(sum(weights)))
        for path, posterior in zip(paths, np.divide(weights, sum(weights))):
            counts.start[path[0]] += posterior
            np.add.at(counts.emission, (symbols, path), posterior)
            for step in pairwise(path):
                counts.transition[step] += posterior
    batch = np.concatenate(sequences), lengths_to_offsets(
        [len(symbols) for symbols in sequences]
    )
    np.testing.assert_allclose(log10_likelihoods(model, *batch), likelihoods)
    actual_counts, total = expectation_step(model, *batch)
    assert total == pytest.approx(sum(likelihoods))
    for actual, expected in zip(actual_counts, counts):
        np.testing.assert_allclose(actual, expected)


@pytest.mark.parametrize("symbols", [20, 65_536])
def test_unigram_statistics_match_reference(spark, symbols):
    rng = random.Random(13)
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_prose(rng, 150, language) for language in [*SYLLABLES] * 20),
    ]
    docs = with_extra_columns(make_corpus_df(spark, texts), "score", "held_out", "word")
    rows = collect_sorted_by_id(
        score_with_hmm(docs, col("doc_id") % 4 == 0, symbols=symbols, iterations=1)
    )
    expected = reference_unigram_scores(
        texts, [doc_id % 4 == 0 for doc_id in range(len(texts))]
    )
    np.testing.assert_allclose([tuple(row)[2:6] for row in rows], expected, rtol=1e-10)
    assert all(-math.inf < row.score < 0 for row in rows)


def test_training_on_full_texts_converges_and_scores_match_forward_algorithm(
    spark, monkeypatch
):
    def spy_on(name):
        results, original = [], getattr(lm_scoring, name)
        monkeypatch.setattr(
            lm_scoring,
            name,
            lambda *args: results.append(original(*args)) or results[-1],
        )
        return results

    rng = random.Random(15)
    texts = [
        generate_prose(rng, count, language)
        for count in (1500, 40, 3)
        for language in SYLLABLES
    ]
    vocabularies, passes, models = map(
        spy_on, ("_count_words", "_sum_counts", "_maximise")
    )
    rows = collect_sorted_by_id(
        score_with_hmm(
            make_corpus_df(spark, texts), col("doc_id") == 4, symbols=50, min_gain=0.002
        )
    )
    gains = [1 - after / before for (_, before), (_, after) in pairwise(passes[1:])]
    assert gains[-1] <= 0.002 < min(gains[:-1], default=1) and passes[-1][
        0
    ].start.sum() == pytest.approx(8)

    words = [split_words(lower_ascii(text)) for text in texts]
    model = models[-1]
    word_to_symbol = {None: 0} | {
        word: symbol for symbol, word in enumerate(vocabularies[0].words, start=2)
    }
    rare_counts = Counter(
        word
        for doc_words in words[:4] + words[5:]
        for word in doc_words
        if word not in word_to_symbol
    )
    for doc_words, row in zip(words, rows, strict=True):
        state, score = model.start, 0.0
        for word in [*doc_words, None]:
            word_prob = (
                1
                if word in word_to_symbol
                else (rare_counts[word] + 0.5)
                / (rare_counts.total() + 0.5 * (len(rare_counts) + 1))
            )
            joint = state * model.emission[word_to_symbol.get(word, 1)] * word_prob
            state = joint / joint.sum() @ model.transition
            score = score + math.log10(joint.sum())
        assert row.score == pytest.approx(score)


def test_training_learns_word_order(spark):
    rng = random.Random(14)
    word_classes = (["the", "a"], ["cat", "dog", "owl"], ["sees", "hears"])
    sentences = [
        [rng.choice(word_class) for word_class in word_classes * 5] for _ in range(200)
    ]
    texts = [*map(" ".join, sentences), " ".join(reversed(sentences[-1]))]
    docs = make_corpus_df(spark, texts)
    early_rows, trained_rows = (
        collect_sorted_by_id(score_with_hmm(docs, col("doc_id") >= 180, iterations=n))
        for n in (1, 40)
    )
    assert sum(row.score for row in trained_rows[:180]) > sum(
        row.score for row in early_rows[:180]
    )
    assert all(row.score > row.base_score for row in trained_rows[180:200])
    assert trained_rows[200].score < trained_rows[199].score - 5


def test_handles_empty_training_set_and_empty_input(spark):
    rows = collect_sorted_by_id(
        score_with_hmm(
            make_corpus_df(spark, ["a b", "a b", None], [1, 1, None]), lit(True)
        )
    )
    assert [tuple(row)[:5] for row in rows] == [
        (1, True, 3, 0, 0),
        (1, True, 3, 0, 0),
        (None, True, 1, 0, 0),
    ]
    np.testing.assert_allclose(
        [row.score for row in rows], np.log10([1 / 8, 1 / 8, 1 / 2])
    )
    assert score_with_hmm(make_corpus_df(spark, []), lit(False)).collect() == []
