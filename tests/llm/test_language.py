"""Test language identification against a reference n-gram naive Bayes model and on unseen texts."""

import random
from collections import Counter

import numpy as np
from pyspark.sql.functions import lit

from kinetrace.llm.language import fit_language_model
from kinetrace.operators.frames import local_table
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    collect_sorted_by_id,
    make_corpus_df,
    generate_prose,
    with_extra_columns,
)


def make_labelled_df(spark, rows):
    return local_table(spark, rows, "text string, lang string").repartition(3)


def ngrams(text):
    padded = f" {text.lower()} "
    return [
        padded[start : start + n]
        for n in (1, 2, 3)
        for start in range(len(padded) - n + 1)
    ]


def test_posteriors_match_reference_naive_bayes(spark):
    train_texts = {"x": ["abab ba", "abab ba", "Añb"], "y": ["bccb 😀c"]}
    rows = [(text, lang) for lang, texts in train_texts.items() for text in texts]
    model = fit_language_model(
        make_labelled_df(spark, [*rows, ("ccc", None), (None, "y"), ("123", "z")])
    )
    lang_counts = [
        Counter(gram for text in texts for gram in ngrams(text))
        for texts in train_texts.values()
    ]
    test_texts = ["ab", "C", "b c😀", "zzz"]
    for test_text, row in zip(
        test_texts,
        collect_sorted_by_id(model.identify(make_corpus_df(spark, test_texts))),
        strict=True,
    ):
        grams = [
            gram
            for gram in ngrams(test_text)
            if gram in lang_counts[0] + lang_counts[1]
        ]
        likelihoods = [
            np.prod(
                [
                    (counts[gram] + 0.1) / (counts.total() + 0.1 * 2**17)
                    for gram in grams
                ]
            )
            for counts in lang_counts
        ]
        joint = np.array([3, 1]) * likelihoods
        assert row.lang_pred == "xy"[joint.argmax()]
        np.testing.assert_allclose(row.score, joint.max() / joint.sum(), rtol=1e-4)


def test_unseen_and_edge_case_texts(spark):
    rng = random.Random(11)
    model = fit_language_model(
        make_labelled_df(
            spark, [(generate_prose(rng, 50, lang), lang) for lang in [*SYLLABLES] * 10]
        )
    )
    expected_langs = [*SYLLABLES] * 20
    mixed_lang_text = generate_prose(rng, 2000, "north") + generate_prose(
        rng, 80_000, "east"
    )
    texts = [
        *(generate_prose(rng, 4, lang) for lang in expected_langs),
        mixed_lang_text,
        *EDGE_CASE_TEXTS,
    ]
    actual = collect_sorted_by_id(
        model.identify(
            with_extra_columns(make_corpus_df(spark, texts), "score", "lang")
        )
    )
    assert [row.lang_pred for row in actual[:61]] == [*expected_langs, "east"]
    for text, row in zip(texts, actual, strict=True):
        has_letter = any(char.isalpha() for char in text or "")
        assert (row.lang_pred != "und") == (0 < row.score <= 1) == has_letter


def test_breaks_ties_by_language_name(spark):
    model = fit_language_model(make_labelled_df(spark, [("same", "b"), ("same", "a")]))
    assert (
        collect_sorted_by_id(
            model.identify(make_corpus_df(spark, ["same"] * 2, [None, None]))
        )
        == [(None, "same", "a", 0.5)] * 2
    )


def test_empty_tables(spark):
    model = fit_language_model(make_corpus_df(spark, []).withColumn("lang", lit("x")))
    assert model.identify(make_corpus_df(spark, ["text"])).collect() == [
        (0, "text", "und", 0.0)
    ]
    assert model.identify(make_corpus_df(spark, [])).collect() == []
