"""Check evaluation jobs, leaderboards, curves and ablations against brute-force references."""

import numpy as np
import pandas as pd
import pytest
from kinetrace.operators.frames import local_table
from kinetrace.operators.metrics import (
    confusion_matrix,
    count_outcomes,
    compute_metrics,
)
from kinetrace.plans import ablation, classifiers
from tests import brute_force
from tests.brute_force import accuracy, rank_votes
from tests.support import collect_sorted_rows


def held_out(predictions):
    return predictions[predictions.split.isin(["test", "fast"])]


def approx_accuracies(predictions):
    return pytest.approx((accuracy(predictions, "test"), accuracy(predictions, "fast")))


def test_metrics_match_hand_computed_values(spark):
    rows = [
        ("test", 0, 0, 0.8),
        ("test", 0, 0, 0.8),
        ("test", 0, 1, 0.25),
        ("test", 1, 1, 0.6),
    ]
    counts_df = count_outcomes(
        local_table(
            spark, rows, "split string, label int, prediction int, p_label double"
        )
    )
    assert compute_metrics(counts_df).first()[1:] == pytest.approx(
        (4, 3, 0.75, 0.75, 0.75, 0.75, 0.585852)
    )
    assert [cell[-1] for cell in collect_sorted_rows(confusion_matrix(counts_df))] == [
        2,
        1,
        0,
        1,
    ]


@pytest.mark.parametrize(
    ("job", "fixture", "formula", "tolerance"),
    [
        (
            classifiers.classify_linear_discriminant,
            "movement_vectors",
            brute_force.linear_discriminant,
            1e-7,
        ),
        (
            classifiers.classify_quadratic_discriminant,
            "traffic_vectors",
            brute_force.quadratic_discriminant,
            1e-7,
        ),
        (
            classifiers.classify_logistic_regression,
            "movement_vectors",
            brute_force.logistic_regression,
            0.005,
        ),
    ],
)
def test_classifier_jobs_match_reference_for_their_modality(
    spark, study, request, job, fixture, formula, tolerance
):
    actual = job(spark, study).toPandas().sort_values("row_id")
    expected = (
        request.getfixturevalue(fixture).score(formula).query("split != 'unused'")
    )
    columns = ["prediction", "p_prediction", "p_label"]
    np.testing.assert_allclose(actual[columns], expected[columns], rtol=tolerance)


def score_without_channels(movement_set, movement_vectors, channels):
    feature_mask = [
        ablation.channel_of(name) not in channels for name in movement_set.feature_names
    ]
    return sum(feature_mask), movement_vectors.columns(feature_mask).score(
        brute_force.gaussian_bayes
    )


def test_channel_ablation_matches_refit_per_channel(
    spark, study, movement_set, movement_vectors
):
    ablations = {
        name: [name]
        for name in (
            "head_pos_y",
            "head_pos_y_vel",
            "left_pos_x",
            "touch_button",
            "tremor",
        )
    }
    ablations |= {"height": ["head_pos_y", "head_pos_y_vel"], "none": []}
    actual = collect_sorted_rows(ablation.channel_ablation(spark, study))
    assert [row[0] for row in actual] == sorted(ablations)
    for ablation_name, feature_count, *scores in actual:
        expected_count, predictions = score_without_channels(
            movement_set, movement_vectors, ablations[ablation_name]
        )
        assert feature_count == expected_count and tuple(scores) == approx_accuracies(
            predictions
        )


def test_greedy_removal_matches_refit_per_trial(
    spark, study, movement_set, movement_vectors
):
    remaining = set(map(ablation.channel_of, movement_set.feature_names))
    removed = []
    expected = []
    while len(remaining) > 1:
        trials = []
        for channel in remaining:
            feature_count, predictions = score_without_channels(
                movement_set, movement_vectors, [*removed, channel]
            )
            correct_by_split = (
                (predictions.prediction == predictions.label)
                .groupby(predictions.split)
                .sum()
            )
            trials.append(
                (
                    correct_by_split["test"],
                    channel,
                    feature_count,
                    correct_by_split["fast"],
                )
            )
        test_correct, channel, feature_count, fast_correct = min(trials)
        remaining.remove(channel)
        removed.append(channel)
        expected.append(
            (len(removed), channel, feature_count, test_correct, fast_correct)
        )
    assert (
        collect_sorted_rows(ablation.greedy_channel_removal(spark, study)) == expected
    )
