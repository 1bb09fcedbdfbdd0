"""Test text statistics against a pure-Python reference, and both quality models on held-out texts."""

import random
import re
import string
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, lit

from kinetrace.llm.conditions import Condition, simplify_conjunction, choose_threshold
from kinetrace.llm.quality_classifier import fit_quality_classifier
from kinetrace.llm.quality_rules import learn_decision_list, screen_by_rules
from kinetrace.llm.rule_ensemble import fit_lasso_logistic
from kinetrace.llm.text_statistics import with_statistics
from kinetrace.operators.frames import local_table
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_corpus_df,
    generate_labelled_texts,
    split_words,
    with_extra_columns,
)
from tests.support import get_physical_plan


def plain_statistics(text):
    text = text or ""
    words = split_words(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)

    def count_chars(characters):
        return sum(map(text.count, characters))

    return {
        "n_words": len(words),
        "n_distinct_words": len(set(words)),
        "word_chars": sum(map(len, words)),
        "n_symbols": count_chars("#*$%&|<>"),
        "n_punctuation": count_chars(string.punctuation) - count_chars("#*$%&|<>"),
        "n_capitals": count_chars(string.ascii_uppercase),
        "n_digits": count_chars(string.digits),
        "n_lines": len(lines),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(
            {
                start + k
                for start, ngram in enumerate(ngrams)
                if ngram_counts[ngram] > 1
                for k in range(5)
            }
        ),
    }


def make_labels_df(spark, pairs):
    return local_table(spark, pairs, "doc_id bigint, label int")


@pytest.fixture(scope="module")
def judged(spark):
    """Build 600 texts followed by edge cases. The first 400 are labelled; a few labels are wrong, null or duplicated."""
    texts, true_labels = generate_labelled_texts(random.Random(8), 600)
    noisy_labels = [
        (doc_id, label ^ (doc_id % 97 == 0))
        for doc_id, label in enumerate(true_labels[:400])
    ]
    labels = make_labels_df(
        spark,
        [*noisy_labels, noisy_labels[1], (None, 1), (450, None), (451, 7), (10**6, 0)],
    )
    return (
        with_extra_columns(
            make_corpus_df(spark, [*texts, *EDGE_CASE_TEXTS]), "label", "score", "kept"
        ),
        labels,
        np.array(true_labels),
    )


def test_statistics_match_reference(spark):
    rng = random.Random(9)
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            "".join(rng.choices(["a ", "B# ", "é\n"], k=rng.randint(1, 60)))
            for _ in range(200)
        ),
    ]
    rows = collect_sorted_by_id(
        with_statistics(with_extra_columns(make_corpus_df(spark, texts), "n_words"))
    )
    for text, row in zip(texts, rows, strict=True):
        expected = plain_statistics(text)
        assert {name: row[name] for name in expected} == expected


def test_rules_reject_held_out_low_quality_texts(judged):
    docs, labels, true_labels = judged
    screened = screen_by_rules(docs, labels)
    rows = collect_sorted_by_id(screened)
    assert (
        np.mean(np.array([row.kept for row in rows[400:600]]) == true_labels[400:])
        >= 0.98
    )
    assert all(
        row.kept == (not row.base_failed and row.rejected_by is None) for row in rows
    )
    assert rows[600].base_failed and rows[-1].base_failed
    assert not re.search(
        "Python|Arrow|Pandas",
        get_physical_plan(screened) + get_physical_plan(with_statistics(docs)),
    )


def test_sequential_covering_learns_conjunction_then_next_rule(spark):
    empty_stats = with_statistics(
        spark.range(2000).select(col("id").alias("doc_id"), lit("").alias("text"))
    )
    counts = {
        "n_words": expr("doc_id % 2 * 90 + 10"),
        "n_digits": expr("doc_id % 5"),
        "word_chars": lit(10),
    }
    stats = empty_stats.withColumns(
        {**counts, "n_symbols": expr("int(doc_id % 49 = 0)")}
    )
    labelled = stats.withColumn(
        "label", expr("int(NOT (n_words = 10 AND n_digits >= 3 OR n_symbols = 1))")
    )
    decision_list = learn_decision_list(labelled)
    assert [len(rule) for rule in decision_list.rules] == [2, 1]
    assert labelled.where(
        decision_list.rejected_by().isNull() != (col("label") == 1)
    ).isEmpty()


def test_classifier_is_sparse_and_accurate_on_held_out_texts(judged):
    docs, labels, true_labels = judged
    model = fit_quality_classifier(docs, labels)
    scores = np.array([row.score for row in collect_sorted_by_id(model.score(docs))])
    assert np.mean((scores[400:600] >= 0.3) == true_labels[400:]) >= 0.98
    assert (
        len(scores) == 600 + len(EDGE_CASE_TEXTS)
        and ((scores >= 0) & (scores <= 1)).all()
    )
    assert 0 < len(model.weights) < 40 and "Python" not in get_physical_plan(
        model.score(docs)
    )
    assert model == fit_quality_classifier(docs.repartition(5), labels)
    accepted = model.accepted(docs)
    assert accepted.dtypes == docs.dtypes and accepted.count() == np.sum(scores >= 0.3)


def test_lasso_satisfies_optimality_conditions():
    rng = np.random.default_rng(10)
    design = rng.random((500, 30)) < 0.4
    design[:, 1] = ~design[:, 0]
    y = (
        rng.random(500) < 1 / (1 + np.exp(1 - 3 * design[:, 0] + 2 * design[:, 5]))
    ).astype(float)
    intercept, weights = fit_lasso_logistic(design, y, np.full(30, 0.02))
    errors = 1 / (1 + np.exp(-intercept - design @ weights)) - y
    gradient = design.T @ errors / 500
    assert abs(errors.mean()) < 1e-5 and (np.abs(gradient) <= 0.02 + 1e-5).all()
    np.testing.assert_allclose(
        gradient[weights != 0], -0.02 * np.sign(weights[weights != 0]), atol=1e-5
    )
    assert np.count_nonzero(weights) <= 6


@pytest.mark.parametrize("pairs", [[], [(1, 1)]])
def test_models_learn_nothing_with_fewer_than_two_classes(spark, pairs):
    docs = make_corpus_df(spark, ["a b c d e f g h i j"] * 3 + [None], [1, 1, None, 2])
    assert [
        row.kept
        for row in collect_sorted_by_id(
            screen_by_rules(docs, make_labels_df(spark, pairs))
        )
    ] == [True, True, False, True]
    assert (
        fit_quality_classifier(docs, make_labels_df(spark, pairs))
        .accepted(docs)
        .count()
        == 4
    )


def test_handles_empty_input(spark):
    docs = make_corpus_df(spark, [])
    labels = make_labels_df(spark, [(1, 0)])
    assert (
        screen_by_rules(docs, labels).collect()
        == fit_quality_classifier(docs, labels).score(docs).collect()
        == []
    )


def test_thresholds_are_rounded_and_conjunctions_are_simplified():
    assert (
        choose_threshold(0.0123, 0.3) == 0.2
        and 1 < choose_threshold(1, 1 + 2e-16) <= 1 + 2e-16
    )
    low, high = (Condition("n_words", True, value) for value in (1, 2))
    assert simplify_conjunction([high, low, low._replace(at_least=False)]) == (
        low._replace(at_least=False),
        high,
    )
