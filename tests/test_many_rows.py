"""Tests that the large-dataset solvers match the small-dataset solvers while doing less work."""

import numpy as np
import pytest

from kinetrace.models import forest, mllib, subtrees
from kinetrace.models.base import TrainRows
from kinetrace.models.blocks import Blocks
from kinetrace.models.histograms import _prefix_suffix_sums
from kinetrace.session import MAX_BROADCAST_NODES, MAX_GROUP_ROWS, changed_settings
from tests.support import assert_same_rows, make_block
from tests.test_large_models import make_sparse_df
from tests.test_models import table


def generate_clusters(num_rows, num_features):
    rng = np.random.default_rng(21)
    y = np.arange(num_rows) % 4
    x = rng.random((4, num_features))[y] + rng.normal(size=(num_rows, num_features)) / 4
    return x * (rng.random(x.shape) < 0.7), y


@pytest.mark.parametrize("paired", [6, 3])
def test_large_dataset_logistic_regression_converges_in_few_passes(
    spark, monkeypatch, paired
):
    (x, y), sum_calls, original_sum = generate_clusters(400, 6), [], Blocks.sum
    x *= [1, 10, 100, 0.1, 1, 0]
    df = (
        table(spark, zip(y.tolist(), x.tolist()))
        if paired == 6
        else make_sparse_df(spark, x, y)
    )
    monkeypatch.setattr(mllib, "_MAX_MLLIB_CELLS", 0)
    monkeypatch.setattr("kinetrace.models.logistic._CURVATURE_CELLS", 4 * paired**2)
    monkeypatch.setattr(
        Blocks, "sum", lambda *args: sum_calls.append(args) or original_sum(*args)
    )
    model = mllib.fit_logistic_regression(TrainRows.of(df.coalesce(1)))
    residuals = model.probabilities(x) - np.eye(4)[y]
    np.testing.assert_allclose(
        (x.T @ residuals + model.weights) / (1 + x.std(axis=0))[:, None], 0, atol=0.01
    )
    assert abs(residuals.sum(axis=0)).max() < 0.01 and 0 < len(sum_calls) < 40


def test_long_histogram_segments_are_summed_in_one_pass():
    class ArraySpy(np.ndarray):
        def __getitem__(self, index):
            reads.append(index)
            return np.asarray(self)[index]

    values = np.arange(8192.0).reshape(2, -1)
    segment_ids = np.arange(2).repeat(4096)
    reads = []
    prefix_sums, suffix_sums = _prefix_suffix_sums(
        values.ravel(), segment_ids.view(ArraySpy)
    )
    np.testing.assert_array_equal(prefix_sums, (values.cumsum(axis=1) - values).ravel())
    np.testing.assert_array_equal(
        suffix_sums, (values.sum(axis=1, keepdims=True) - values.cumsum(axis=1)).ravel()
    )
    assert len(reads) == 2
    assert _prefix_suffix_sums(np.array([2.0**70, 1, 2]), np.array([0, 1, 1]))[
        0
    ].tolist() == [0, 0, 1]


@pytest.mark.parametrize("is_sparse", [False, True])
def test_large_dataset_neural_network_matches_mllib(spark, monkeypatch, is_sparse):
    x, y = generate_clusters(1100, 6)
    train = TrainRows.of(
        make_sparse_df(spark, x, y)
        if is_sparse
        else table(spark, zip(y.tolist(), x.tolist()))
    )
    expected = mllib.fit_neural_network(train, units=5, iterations=12).probabilities(x)
    monkeypatch.setattr(mllib, "_MAX_MLLIB_CELLS", 0)
    monkeypatch.delattr(mllib, "MultilayerPerceptronClassifier")
    with changed_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 300}):
        actual = mllib.fit_neural_network(train, units=5, iterations=12).probabilities(
            x
        )
    np.testing.assert_allclose(actual, expected, rtol=1e-6)


@pytest.mark.parametrize("depth", [3, 30])
def test_histogram_splits_match_sort_based_splits_on_large_nodes(monkeypatch, depth):
    (x, y), sort_sizes, original_best_splits = (
        generate_clusters(20_000, 9),
        [],
        subtrees._best_splits,
    )
    tree_args = (
        *make_block(x.T * 60, y),
        np.arange(len(y)).repeat(y % 3),
        subtrees.TreeParams(3, (False, True), depth),
        5,
    )
    monkeypatch.setattr(
        subtrees,
        "_best_splits",
        lambda *args: sort_sizes.append(len(args[1])) or original_best_splits(*args),
    )
    (actual, gains), rows_sorted_with_histograms = subtrees.grow_subtree(
        *tree_args
    ), sum(sort_sizes)
    monkeypatch.setattr(subtrees, "is_worth_counting", lambda *_: False)
    expected, expected_gains = subtrees.grow_subtree(*tree_args)
    assert (
        sorted(zip(*actual[:2])) == sorted(zip(*expected[:2]))
        and rows_sorted_with_histograms < sum(sort_sizes) / 3
    )
    np.testing.assert_equal(
        *(
            tree.voter()(x.T.copy() * 59, np.arange(len(y)), 0)
            for tree in (actual, expected)
        )
    )
    np.testing.assert_allclose(gains, expected_gains)


def test_split_search_skips_features_that_are_all_zero_in_node(monkeypatch):
    rng = np.random.default_rng(22)
    search_widths = []
    original_best_splits = subtrees._best_splits
    counts = rng.random((2000, 60)) < 0.001
    y = rng.integers(4, size=60)
    tree_args = (
        *make_block(counts, y),
        np.arange(60),
        subtrees.TreeParams(5, (False,), 30),
        5,
    )
    monkeypatch.setattr(
        subtrees,
        "_best_splits",
        lambda *args: search_widths.append(args[-1].shape[1])
        or original_best_splits(*args),
    )
    actual = subtrees.grow_subtree(*tree_args)
    assert 5 < max(search_widths) <= counts.sum()
    monkeypatch.setattr(subtrees, "_MANY_FEATURES", 2000)
    np.testing.assert_equal(actual, subtrees.grow_subtree(*tree_args))


def test_forest_skips_per_level_passes_when_binned_data_fits_in_one_task(spark):
    x, y = generate_clusters(3000, 4)
    df = table(spark, zip(y.tolist(), x.tolist())).coalesce(2)
    train = TrainRows.of(df.where("row_id < 2500"))
    expected = forest.fit_forest(train, 5, bootstrap=True)
    with changed_settings(spark, {MAX_GROUP_ROWS: 1000}):
        actual = forest.fit_forest(train, 5, bootstrap=True)
    assert actual.crown.shape[1] == 5
    assert_same_rows(actual.score(df), expected.score(df), tolerance=0)


@pytest.mark.parametrize("exact", [False, True])
def test_forest_above_broadcast_limit_scores_rows_in_batches(spark, monkeypatch, exact):
    (x, y), vote_dfs, original_cogroup = (
        generate_clusters(1500, 4),
        [],
        forest.cogroup_in_chunks,
    )
    df = table(spark, zip(y.tolist(), x.tolist())).coalesce(2)
    model = forest.fit_forest(TrainRows.of(df.where("row_id < 1000")), 6, exact=exact)
    with_duplicates_df = df.union(df.where("row_id < 9"))
    expected = model.score(with_duplicates_df)
    monkeypatch.setattr(
        forest,
        "cogroup_in_chunks",
        lambda *args: vote_dfs.append(original_cogroup(*args)) or vote_dfs[-1],
    )
    with changed_settings(spark, {MAX_BROADCAST_NODES: 1}):
        assert_same_rows(model.score(with_duplicates_df), expected, tolerance=0)
        assert model.score(df.limit(0)).count() == 0
    assert vote_dfs[0].count() <= 6 * 4
