"""Test both quality models against a pure-Python exhaustive search, and check their documented tie-breaking."""

import math
import random
from itertools import pairwise, product
from typing import NamedTuple

import numpy as np
import pytest
from pyspark.sql.functions import expr

from kinetrace.llm.conditions import (
    Condition,
    describe,
    simplify_conjunction,
    choose_threshold,
)
from kinetrace.llm.quality_classifier import fit_quality_classifier
from kinetrace.llm.quality_rules import learn_decision_list, screen_by_rules
from kinetrace.llm.rule_ensemble import extract_tree_rules
from kinetrace.llm.text_statistics import FEATURES, with_statistics
from tests.llm.test_quality import make_labels_df, plain_statistics
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_corpus_df,
    generate_labelled_texts,
)


class Example(NamedTuple):
    features: dict[str, float]
    label: int
    prunes: bool


def reference_features(text):
    counts = plain_statistics(text)
    n_words, n_lines, n_chars = (
        max(counts[name], 1) for name in ("n_words", "n_lines", "word_chars")
    )
    return {
        "n_words": float(counts["n_words"]),
        "word_length": counts["word_chars"] / n_words,
        "words_per_line": counts["n_words"] / n_lines,
        "word_variety": math.log(1 + counts["n_distinct_words"])
        / math.log(1 + n_words),
        "repeat_word_share": counts["n_repeat_words"] / n_words,
        "dup_line_share": counts["n_dup_lines"] / n_lines,
        "symbol_share": counts["n_symbols"] / n_chars,
        "punctuation_share": counts["n_punctuation"] / n_chars,
        "capital_share": counts["n_capitals"] / n_chars,
        "digit_share": counts["n_digits"] / n_chars,
    }


def matches_rule(rule, features):
    return all(
        (features[condition.feature] >= condition.threshold) == condition.at_least
        for condition in rule
    )


def count_covered_labels(rule, examples):
    labels = [
        example.label for example in examples if matches_rule(rule, example.features)
    ]
    return labels.count(0), labels.count(1)


def get_adjacent_value_pairs(examples, feature_name):
    return pairwise(sorted({example.features[feature_name] for example in examples}))


def get_log_bin(value):
    return math.floor(8 * math.log2(value)) if value else None


def find_best_condition(examples):
    """Find the highest-gain condition by counting the rows on both sides of every split between adjacent bins."""
    (total_bad, total_good), candidates = count_covered_labels((), examples), []
    for name in FEATURES:
        for (low, high), at_least in product(
            get_adjacent_value_pairs(examples, name), (False, True)
        ):
            if get_log_bin(low) != get_log_bin(high):
                condition = Condition(name, at_least, choose_threshold(low, high))
                bad, good = count_covered_labels([condition], examples)
                if bad / (bad + good) > total_bad / len(examples):
                    gain = bad * (
                        math.log2(bad / (bad + good))
                        - math.log2(total_bad / len(examples))
                    )
                    candidates.append((gain, 1 - low / high, condition))
    return max(candidates)[-1] if candidates else None


def reference_decision_list(examples):
    rules = []
    while len(rules) < 12:
        grow_set, prune_set = (
            [example for example in examples if example.prunes == is_pruning]
            for is_pruning in (False, True)
        )
        grown_rule = ()
        while len(grown_rule) < 4 and (
            condition := find_best_condition(
                [
                    example
                    for example in grow_set
                    if matches_rule(grown_rule, example.features)
                ]
            )
        ):
            grown_rule += (condition,)
        prefix_counts = {
            grown_rule[: i + 1]: count_covered_labels(grown_rule[: i + 1], examples)
            for i in range(len(grown_rule))
        }
        valid_prefixes = [
            prefix
            for prefix, (bad, good) in prefix_counts.items()
            if bad >= 3 and bad >= 4 * good
        ]
        prune_scores = {
            prefix: np.subtract(*count_covered_labels(prefix, prune_set))
            for prefix in valid_prefixes
        }
        rule = max(
            (prefix for prefix in valid_prefixes if prune_scores[prefix] > 0),
            key=prune_scores.get,
            default=grown_rule,
        )
        if rule not in valid_prefixes:
            break
        rules.append(simplify_conjunction(rule))
        examples = [
            example for example in examples if not matches_rule(rule, example.features)
        ]
    return rules


def reference_regression_tree(examples, residuals, feature_names, depth, path=()):
    """Yield (path, is_leaf) for each node of a regression tree, recomputing the error of every split from scratch."""
    node_indices = [
        i for i, example in enumerate(examples) if matches_rule(path, example.features)
    ]
    node_examples = [examples[i] for i in node_indices]
    errors = residuals[node_indices]
    splits = []
    for name in feature_names if len(path) < depth else ():
        values = np.array([example.features[name] for example in node_examples])
        for low, high in get_adjacent_value_pairs(node_examples, name):
            sides = errors[values <= low], errors[values > low]
            gain = len(errors) * errors.var() - sum(
                len(side) * side.var() for side in sides
            )
            if min(map(len, sides)) >= 2 and gain > 1e-9:
                splits.append((round(gain, 9), name, choose_threshold(low, high)))
    yield path, not splits
    if splits:
        _, name, threshold = max(splits, key=lambda split: split[0])
        for at_least in (True, False):
            yield from reference_regression_tree(
                examples,
                residuals,
                feature_names,
                depth,
                (*path, Condition(name, at_least, threshold)),
            )


@pytest.fixture(scope="module")
def corpus(spark):
    """Build a corpus in which corrupted texts and short texts of short words are labelled low quality.

    A few labels are flipped, and the edge-case texts are unlabelled.
    """
    texts, is_clean = generate_labelled_texts(random.Random(21), 450)
    features = [reference_features(text) for text in (*texts, *EDGE_CASE_TEXTS)]
    is_terse = [
        doc_features["n_words"] < 80 and doc_features["word_length"] < 6.1
        for doc_features in features
    ]
    labels = [int(is_clean[i] and not is_terse[i]) ^ (i % 61 == 0) for i in range(360)]
    prune_flags = spark.range(360).select(expr("pmod(xxhash64(id), 3) = 0")).collect()
    examples = [
        Example(doc_features, label, flag)
        for doc_features, label, (flag,) in zip(features, labels, prune_flags)
    ]
    return (
        make_corpus_df(spark, [*texts, *EDGE_CASE_TEXTS]),
        make_labels_df(spark, enumerate(labels)),
        features,
        examples,
    )


def test_decision_list_and_predictions_match_exhaustive_search(corpus):
    docs, labels, features, examples = corpus
    rules = reference_decision_list(examples)
    assert len(rules) >= 3 and max(map(len, rules)) >= 2
    for row, doc_features in zip(
        collect_sorted_by_id(screen_by_rules(docs, labels)), features, strict=True
    ):
        reason = next(
            (describe(rule) for rule in rules if matches_rule(rule, doc_features)), None
        )
        base_failed = (
            doc_features["n_words"] < 10 or doc_features["repeat_word_share"] > 0.2
        )
        assert (row.base_failed, row.rejected_by, row.kept) == (
            base_failed,
            reason,
            not (base_failed or reason),
        )


def test_learning_continues_when_prune_set_favours_imprecise_rule(corpus):
    docs, labels, _, examples = corpus
    predictions = collect_sorted_by_id(screen_by_rules(docs, labels))
    assert (
        np.mean(
            [row.kept == example.label for row, example in zip(predictions, examples)]
        )
        >= 0.9
    )


@pytest.mark.parametrize(
    ("usual_symbols", "winner"), [(1, "digit_share"), (0, "symbol_share")]
)
def test_gain_ties_break_by_wider_gap_then_last_feature_name(
    spark, usual_symbols, winner
):
    stats = with_statistics(
        spark.range(60).selectExpr("id AS doc_id", "'' AS text", "int(id % 2) AS label")
    )
    counts = {
        "n_digits": "5 - 5 * label",
        "n_symbols": f"IF(label = 1, {usual_symbols}, 5)",
        "word_chars": "10",
    }
    [[condition]] = learn_decision_list(
        stats.withColumns({name: expr(sql) for name, sql in counts.items()})
    ).rules
    assert (condition.feature, condition.at_least) == (winner, True)


def test_boosted_tree_paths_match_exhaustive_search(corpus):
    examples = corpus[-1]
    x = np.array(
        [[example.features[name] for name in FEATURES] for example in examples]
    )
    y = np.array([example.label for example in examples], float)
    rng, expected = np.random.default_rng(5), set()
    margin = np.full(len(y), math.log((y.sum() + 0.5) / ((1 - y).sum() + 0.5)))
    for _ in range(4):
        p = 1 / (1 + np.exp(-margin))
        feature_names = [list(FEATURES)[i] for i in sorted(rng.permutation(10)[:5])]
        for path, is_leaf in reference_regression_tree(
            examples, y - p, feature_names, depth=2
        ):
            covered = np.array(
                [matches_rule(path, example.features) for example in examples]
            )
            expected |= {covered.tobytes()} if path else set()
            margin[covered] += (
                is_leaf
                * 0.3
                * (y - p)[covered].sum()
                / (1 + (p - p * p)[covered].sum())
            )
    assert len(expected) > 12
    assert {
        covered.tobytes()
        for covered in extract_tree_rules(x, y, trees=4, depth=2, seed=5).values()
    } == expected


def test_split_ties_break_by_earlier_feature_then_lower_threshold():
    x = np.tile(np.arange(8.0)[:, None], len(FEATURES))
    y = np.array([0, 0, 1, 1, 1, 1, 0, 0.0])
    first_feature = list(FEATURES)[min(np.random.default_rng(0).permutation(10)[:5])]
    assert list(extract_tree_rules(x, y, 1, 1, 0)) == [
        (Condition(first_feature, at_least, 1.5),) for at_least in (True, False)
    ]


def test_scores_match_reference_and_weights_are_optimal(corpus):
    docs, labels, features, examples = corpus
    model = fit_quality_classifier(docs, labels, penalty=0.03)
    design = np.array(
        [
            [matches_rule(rule, doc_features) for rule in model.weights]
            for doc_features in features
        ],
        float,
    )
    weights = np.array(list(model.weights.values()))
    expected = 1 / (1 + np.exp(-model.intercept - design @ weights))
    np.testing.assert_allclose(
        [row.score for row in collect_sorted_by_id(model.score(docs))],
        expected,
        rtol=1e-12,
    )

    n_examples = len(examples)
    gradient = (
        design[:n_examples].T
        @ (expected[:n_examples] - [example.label for example in examples])
        / n_examples
    )
    penalties = np.array(
        [0.03 / math.sqrt(n_examples) * len(rule) ** 0.25 for rule in model.weights]
    )
    np.testing.assert_allclose(gradient, -np.sign(weights) * penalties, atol=1e-5)
