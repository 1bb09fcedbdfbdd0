"""Out-of-fold scoring: each row is scored by a model trained without its fold, for any classifier or feature count."""

import numpy as np
import pytest
from pyspark.sql.functions import col, expr

from kinetrace.models import folds
from kinetrace.models.folds import score_out_of_fold
from kinetrace.session import MAX_BROADCAST_BYTES, changed_settings
from tests import brute_force
from tests.support import assert_same_rows
from tests.test_large_models import low_rank_posteriors, make_sparse_df
from tests.test_models import table


def pooled_posteriors(x, y, probes):
    """Compute reference LDA posteriors using the pseudo-inverse of the class-centred rows."""
    means = np.array([x[y == label].mean(axis=0) for label in np.unique(y)])
    whitening = np.linalg.pinv(
        (x - means[y]) / np.sqrt(len(y) - len(means)), rcond=1e-5
    )
    distances = np.square((probes[:, None] - means) @ whitening).sum(axis=2)
    return brute_force.normalise(np.log(np.bincount(y)) - distances / 2)


def assign_three_folds(df):
    return df.withColumn("fold", col("row_id") % 3)


@pytest.mark.parametrize(
    ("classifier", "posteriors"),
    [
        ("linear_discriminant", pooled_posteriors),
        ("quadratic_discriminant", low_rank_posteriors),
    ],
)
def test_out_of_fold_scores_match_numpy_on_wide_sparse_features(
    spark, classifier, posteriors
):
    rng = np.random.default_rng(21)
    y = np.arange(48) % 4
    fold = np.arange(48) % 3
    x = 0.01 * rng.random((48, 6000)) * (rng.random((48, 6000)) < 0.05)
    expected = np.zeros((48, 4))
    for held_out in (fold == fold_id for fold_id in range(3)):
        expected[held_out] = posteriors(x[~held_out], y[~held_out], x[held_out])
    actual = (
        score_out_of_fold(
            assign_three_folds(make_sparse_df(spark, x, y)), "fold", classifier
        )
        .toArrow()
        .sort_by("row_id")
    )
    assert actual["prediction"].to_pylist() == expected.argmax(axis=1).tolist()
    np.testing.assert_allclose(actual["p_label"], expected[np.arange(48), y], atol=1e-7)


def test_merged_moments_match_per_fold_fits(spark):
    rng = np.random.default_rng(22)
    y = np.append(np.arange(599) % 4, 9)
    x = rng.normal(size=(600, 100)) + 0.2 * y[:, None]
    df = assign_three_folds(table(spark, zip(y.tolist(), x.tolist())).coalesce(2))
    merged_scores = score_out_of_fold(df, "fold", "linear_discriminant").toArrow()
    with changed_settings(spark, {MAX_BROADCAST_BYTES: 2 * 8 * 100**2}):
        assert_same_rows(
            score_out_of_fold(df, "fold", "linear_discriminant"), merged_scores, 1e-7
        )


@pytest.mark.parametrize("fold", ["0", "if(row_id = 0, 0, NULL)", "int(NULL)"])
def test_returns_no_rows_with_fewer_than_two_folds(spark, fold):
    df = make_sparse_df(spark, np.eye(4), np.arange(4) % 2).withColumn(
        "fold", expr(fold)
    )
    assert (
        score_out_of_fold(df, "fold", "gaussian_bayes")
        .select("prediction", "p_label")
        .collect()
        == []
    )


def test_raises_when_fold_count_exceeds_limit(spark, monkeypatch):
    monkeypatch.setattr(folds, "MAX_FOLDS", 2)
    with pytest.raises(ValueError, match="More than 2 folds"):
        score_out_of_fold(
            assign_three_folds(make_sparse_df(spark, np.eye(4), np.arange(4))),
            "fold",
            "gaussian_bayes",
        )
