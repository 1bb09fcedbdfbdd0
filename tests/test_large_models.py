"""Tests that models scale to many features, labels or index cells with unchanged results and bounded work per step."""

from functools import partial

import numpy as np
import pytest
from pyspark.ml.linalg import SparseVector

from kinetrace.models.base import TrainRows
from kinetrace.models.blocks import Blocks
from kinetrace.models.boosting import fit_gradient_boosting
from kinetrace.models.forest import fit_extra_trees
from kinetrace.models.lineup import CLASSIFIERS, fit_classifier, load_model
from kinetrace.models.mllib import fit_neural_network
from kinetrace.models.neighbours import NeighboursModel, fit_nearest_neighbours
from kinetrace.models.stumps import fit_boosted_stumps
from kinetrace.session import (
    MAX_BROADCAST_BYTES,
    MAX_GROUP_ROWS,
    changed_settings,
    map_concurrently,
)
from tests import brute_force
from tests.brute_force import Vectors
from tests.test_models import assert_same_predictions, collect_predictions, table


def make_sparse_df(spark, x, y):
    vectors = (SparseVector(len(row), np.flatnonzero(row), row[row != 0]) for row in x)
    df = spark.createDataFrame(
        list(zip(range(len(y)), y.tolist(), vectors)), ["row_id", "label", "features"]
    )
    return df.coalesce(2).cache()


def probabilities(model, df):
    return np.array(
        [
            row.probability
            for row in model.with_probabilities(df).orderBy("row_id").collect()
        ]
    )


def low_rank_posteriors(x, y, probes):
    """Compute reference QDA posteriors using an SVD of each class's centred rows."""
    scores = []
    for class_rows in (x[y == label] for label in np.unique(y)):
        _, singular_values, components = np.linalg.svd(
            class_rows - class_rows.mean(axis=0), full_matrices=False
        )
        variances = singular_values**2 / max(len(class_rows) - 1, 1) + 0.001
        offsets = probes - class_rows.mean(axis=0)
        projections = offsets @ components.T
        distances = (
            projections**2 @ (1 / variances)
            + np.square(offsets - projections @ components).sum(axis=1) / 0.001
        )
        scores.append(
            np.log(len(class_rows)) - (np.log(variances / 0.001).sum() + distances) / 2
        )
    return brute_force.normalise(np.column_stack(scores))


def test_qda_matches_numpy_with_many_classes_and_features(spark, tmp_path):
    rng = np.random.default_rng(9)
    y = np.arange(420) % 60
    x = rng.normal(scale=0.01, size=(420, 5000)) * (rng.random((420, 5000)) < 0.2)
    df = make_sparse_df(spark, x, y)
    expected = low_rank_posteriors(x[:400], y[:400], x[400:])
    fit_classifier("quadratic_discriminant", df.where("row_id < 400")).save(
        spark, str(tmp_path)
    )
    model = load_model(spark, str(tmp_path))
    test_df = df.where("row_id >= 400")
    np.testing.assert_allclose(probabilities(model, test_df), expected, rtol=1e-8)
    with changed_settings(spark, {MAX_BROADCAST_BYTES: 10 << 20}):
        assert (
            model.factors.selectExpr("sum(octet_length(directions))").first()[0]
            > 10 << 20
        )
        np.testing.assert_allclose(probabilities(model, test_df), expected, rtol=1e-8)


@pytest.mark.parametrize(
    ("name", "width"), [("quadratic_discriminant", 12), ("linear_discriminant", 150)]
)
def test_chunked_tree_reduced_factors_match_brute_force(
    spark, monkeypatch, name, width
):
    y = np.random.default_rng(10).permutation([3] * 80 + [5] * 12 + [6] * 7 + [9])
    df = table(
        spark,
        zip(
            y.tolist(),
            (np.random.default_rng(11).normal(size=(100, width)) / 30).tolist(),
        ),
    )
    monkeypatch.setattr("kinetrace.operators.merging.FAN_IN", 3)
    monkeypatch.setattr(
        "kinetrace.models.discriminant.strips_of",
        lambda _: [slice(0, 2), slice(2, None)],
    )
    expected = Vectors.of(df).score(getattr(brute_force, name))
    assert_same_predictions(collect_predictions(fit_classifier(name, df), df), expected)


def test_sparse_and_dense_features_give_same_probabilities_for_all_models(spark):
    rng = np.random.default_rng(12)
    y = np.arange(90) % 3
    x = (rng.normal(size=(90, 14)) + y[:, None]) * (rng.random((90, 14)) < 0.3)
    x[np.arange(14) % 4 == y[:, None]] = 0
    input_dfs = table(spark, zip(y.tolist(), x.tolist())).coalesce(2), make_sparse_df(
        spark, x, y
    )
    train_sets = [TrainRows.of(df.where("row_id < 70")) for df in input_dfs]
    fast_classifiers = {
        "extra_trees": partial(fit_extra_trees, tree_count=4),
        "neural_network": partial(fit_neural_network, units=4, iterations=3),
        "boosted_stumps": partial(fit_boosted_stumps, stump_count=3),
        "gradient_boosting": partial(fit_gradient_boosting, stages=2, depth=2),
    }

    def assert_sparse_matches_dense(classifier):
        results = [
            probabilities(classifier(train), df)
            for train, df in zip(train_sets, input_dfs)
        ]
        np.testing.assert_allclose(*results, atol=1e-6, err_msg=str(classifier))

    map_concurrently(
        spark, assert_sparse_matches_dense, (CLASSIFIERS | fast_classifiers).values()
    )


def test_knn_prunes_distant_cells_before_shuffle(spark, monkeypatch):
    rng = np.random.default_rng(13)
    candidate_counts = []
    original_sweep = NeighboursModel._sweep
    x = np.vstack(
        [rng.random((1500, 2)).round(2), [[40.0, 40.0]], np.full((200, 2), 0.5)]
    )
    df = table(spark, zip(rng.integers(4, size=len(x)).tolist(), x.tolist())).coalesce(
        2
    )

    def sweep_spy(model, probes, routes):
        candidate_counts.extend(
            model.sizes[cells].sum() for (cells,) in routes.select("cells").collect()
        )
        return original_sweep(model, probes, routes)

    monkeypatch.setattr(NeighboursModel, "_sweep", sweep_spy)
    with changed_settings(spark, {MAX_GROUP_ROWS: 100}):
        model = fit_classifier(
            partial(fit_nearest_neighbours, cell_rows=20), df.where("row_id % 3 = 1")
        )
        actual = collect_predictions(model, df)
    vectors = Vectors.of(df)
    assert_same_predictions(
        actual,
        vectors.score(brute_force.nearest_neighbours, vectors.rows.row_id % 3 == 1),
    )
    assert len(candidate_counts) == 18 and 0 < sum(candidate_counts) < 2 * len(x) / 3


@pytest.mark.parametrize(
    "fit",
    [
        partial(fit_gradient_boosting, stages=2, depth=2),
        partial(fit_boosted_stumps, stump_count=2),
    ],
)
def test_distributed_split_search_matches_centralised_search(
    movement_set, monkeypatch, fit
):
    train = TrainRows.of(movement_set.split("train"))
    expected = collect_predictions(fit(train), movement_set.rows)
    monkeypatch.setattr("kinetrace.models.blocks._PART_BYTES", 5000)
    assert_same_predictions(
        collect_predictions(fit(train), movement_set.rows), expected
    )


def test_histograms_with_many_labels_are_not_collected_to_driver(spark, monkeypatch):
    columns = (
        "id AS row_id",
        "int(IF(id < 2000, id % 1000, 0)) AS label",
        "array_repeat(double(id), 10) AS features",
    )
    df = spark.range(3000, numPartitions=2).selectExpr(*columns)
    monkeypatch.delattr(Blocks, "sum")
    model = fit_gradient_boosting(TrainRows.of(df), stages=1)
    assert (
        model.values.shape == (1, 1000, 64)
        and model.probabilities(np.full((1, 10), 2900.0)).argmax() == 0
    )


def test_evicted_block_replays_only_updates_since_last_checkpoint(spark, movement_set):
    update_count = spark.sparkContext.accumulator(0)

    def increment(features):
        update_count.add(1)
        return (features + 1,)

    with Blocks(
        TrainRows.of(movement_set.split("train")), lambda features, classes: (features,)
    ) as blocks:
        for step in range(4):
            blocks.update(increment, checkpoint=step in (0, 2))
        sum_before = blocks.sum(np.sum)
        count_before = update_count.value
        for cached_rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
            cached_rdd.unpersist(True)
        assert (
            blocks.sum(np.sum) == sum_before
            and update_count.value == count_before * 5 // 4
        )
