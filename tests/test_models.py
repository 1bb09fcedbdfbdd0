"""Classifier tests: exact models against brute-force references, the rest by accuracy and component checks."""

from functools import partial

import numpy as np
import pytest
from pyspark import SparkContext
from pyspark.ml.classification import MultilayerPerceptronClassifier

from kinetrace.models.base import SEED, TrainRows
from kinetrace.models.binning import to_bins
from kinetrace.models.blocks import Blocks
from kinetrace.models.boosting import fit_gradient_boosting
from kinetrace.models.folds import fit_out_of_fold
from kinetrace.models.forest import fit_forest
from kinetrace.models.lineup import CLASSIFIERS, fit_classifier
from kinetrace.models.mllib import to_mllib_vectors, fit_neural_network
from kinetrace.models.neighbours import fit_nearest_neighbours
from kinetrace.models.node_index import NodeIndex
from kinetrace.models.stumps import best_gini_split, fit_boosted_stumps
from kinetrace.models.subtrees import TreeParams, grow_subtree
from kinetrace.models.svm import fit_kernel_svm, fourier_features
from kinetrace.operators.frames import local_table
from kinetrace.operators.metrics import split_accuracies
from kinetrace.plans import classifiers
from kinetrace.session import (
    MAX_BROADCAST_BYTES,
    MAX_BROADCAST_NODES,
    MAX_GROUP_ROWS,
    changed_settings,
)
from tests import brute_force
from tests.support import assert_same_rows, make_block, collect_sorted_rows

EXACT_MODELS = [
    "gaussian_bayes",
    "bernoulli_bayes",
    "linear_discriminant",
    "quadratic_discriminant",
    "nearest_neighbours",
]


def table(spark, labelled_vectors):
    rows = [(row_id, "train", *row) for row_id, row in enumerate(labelled_vectors)]
    return local_table(
        spark, rows, "row_id bigint, split string, label int, features array<double>"
    )


def collect_predictions(model, df):
    return model.score(df).toPandas().sort_values("row_id", ignore_index=True)


def assert_same_predictions(actual, expected, tolerance=1e-7):
    assert actual.prediction.tolist() == expected.prediction.tolist()
    columns = ["p_prediction", "p_label"]
    np.testing.assert_allclose(actual[columns], expected[columns], rtol=tolerance)


@pytest.mark.parametrize("name", EXACT_MODELS)
def test_closed_form_models_match_brute_force(movement_set, movement_vectors, name):
    actual = collect_predictions(
        fit_classifier(name, movement_set.split("train")), movement_set.rows
    )
    assert_same_predictions(actual, movement_vectors.score(getattr(brute_force, name)))


def test_logistic_regression_converges_to_exact_solution(
    movement_set, movement_vectors
):
    actual = collect_predictions(
        fit_classifier("logistic_regression", movement_set.split("train")),
        movement_set.rows,
    )
    assert_same_predictions(
        actual, movement_vectors.score(brute_force.logistic_regression), tolerance=0.005
    )


@pytest.mark.parametrize(
    ("job", "least_train", "least_test"),
    [
        (classifiers.classify_kernel_svm, 0.9, 0.85),
        (classifiers.classify_extra_trees, 0.99, 0.9),
        (classifiers.classify_decision_tree, 0.99, 0.75),
        (classifiers.classify_random_forest, 0.99, 0.9),
        (classifiers.classify_neural_network, 0.95, 0.85),
        (classifiers.classify_boosted_stumps, 0.25, 0.25),
        (classifiers.classify_gradient_boosting, 0.95, 0.75),
    ],
)
def test_held_out_accuracy_on_supplied_tables(
    spark, supplied, job, least_train, least_test
):
    accuracies = split_accuracies(job(spark, str(supplied / "sf0.01")))
    assert accuracies["train"] >= least_train and accuracies["test"] >= least_test


def test_neighbour_search_is_exact_across_cells_and_shards(
    spark, movement_set, movement_vectors
):
    with changed_settings(spark, {MAX_GROUP_ROWS: 8}):
        model = fit_classifier(
            partial(fit_nearest_neighbours, cell_rows=10), movement_set.split("train")
        )
    assert len(model.centres) > 5 and model.shards.max() > 1
    assert_same_predictions(
        collect_predictions(model, movement_set.rows),
        movement_vectors.score(brute_force.nearest_neighbours),
    )


def test_neighbour_search_is_exact_across_blocks_and_batches(
    spark, movement_set, movement_vectors
):
    model = fit_classifier(
        partial(fit_nearest_neighbours, cell_rows=40), movement_set.split("train")
    )
    with changed_settings(
        spark, {MAX_GROUP_ROWS: 150, "spark.sql.execution.arrow.maxRecordsPerBatch": 7}
    ):
        actual = collect_predictions(model, movement_set.rows)
    assert_same_predictions(
        actual, movement_vectors.score(brute_force.nearest_neighbours)
    )


def test_neighbour_index_keeps_at_most_k_duplicate_vectors(spark):
    df = table(spark, [(int(i >= 2), [1.0, 1.0]) for i in range(300)])
    model = fit_classifier("nearest_neighbours", df)
    assert model.members.count() == 5
    assert set(collect_sorted_rows(model.score(df), "prediction", "p_prediction")) == {
        (1, 0.6)
    }


def test_subtree_split_matches_full_histogram_split():
    rng = np.random.default_rng(3)
    for _ in range(20):
        bins = rng.integers(12, size=(4, 60)).astype(np.uint8)
        classes = rng.integers(5, size=60)
        weights = rng.integers(1, 4, size=60)
        histogram = np.zeros((4, 12, 5))
        np.add.at(
            histogram, (np.arange(4)[:, None], bins, classes), np.tile(weights, (4, 1))
        )
        block, cuts = make_block(bins, classes)
        subtree, gains = grow_subtree(
            block,
            cuts,
            np.arange(60).repeat(weights),
            TreeParams(4, (False,), depth=1),
            key=1,
        )
        split = best_gini_split(histogram)
        assert gains.sum() == pytest.approx(split.gain)
        assert (subtree.feature[0], subtree.threshold[0]) == (
            split.slot,
            cuts[split.slot, split.threshold],
        )


def test_subtree_skips_constant_features_and_returns_class_proportions_for_impure_leaves():
    bins = np.zeros((30, 4), np.uint8)
    bins[17] = [0, 0, 5, 9]
    classes = np.array([0, 1, 1, 2])
    weights = np.array([3, 1, 1, 1])
    block, cuts = make_block(bins, classes)
    subtree, _ = grow_subtree(
        block,
        cuts,
        np.arange(4).repeat(weights),
        TreeParams(1, (False,), depth=30),
        key=0,
    )
    assert list(zip(*subtree.voter()(block.values, np.arange(4), 0))) == [
        *(
            (row_index, *vote)
            for row_index in (0, 1)
            for vote in ((0, 0.75), (1, 0.25))
        ),
        (2, 1, 1),
        (3, 2, 1),
    ]


@pytest.mark.parametrize("bootstrap", [False, True])
def test_forest_fits_and_scores_above_task_and_broadcast_limits(
    spark, movement_set, bootstrap
):
    with changed_settings(spark, {MAX_GROUP_ROWS: 60}):
        model = fit_forest(
            TrainRows.of(movement_set.split("train")),
            tree_count=15,
            bootstrap=bootstrap,
        )
    assert model.subtrees.count() > 30
    assert model.importances().sum() == pytest.approx(1)
    broadcast_result = model.with_probabilities(movement_set.rows)
    with changed_settings(spark, {MAX_BROADCAST_NODES: 1, MAX_GROUP_ROWS: 60}):
        assert_same_rows(model.with_probabilities(movement_set.rows), broadcast_result)
    accuracies = split_accuracies(model.score(movement_set.rows))
    assert accuracies["train"] > 0.98 and accuracies["test"] > 0.7


@pytest.mark.usefixtures("tight_limits")
def test_oversized_leaves_get_class_proportions_without_collecting_rows(spark):
    df = table(spark, [(3, [0.0])] * 90 + [(5, [1.0])] * 30 + [(8, [1.0])] * 10)
    scored_df = fit_classifier("decision_tree", df).score(df)
    assert set(collect_sorted_rows(scored_df, "label", "prediction", "p_label")) == {
        (3, 3, 1),
        (5, 5, 0.75),
        (8, 5, 0.25),
    }


def test_large_forest_shuffles_rows_once_per_node_group_not_per_tree(
    spark, movement_set, monkeypatch
):
    train = TrainRows.of(movement_set.split("train"))
    shuffled_rows = []
    original_visits = NodeIndex.visits

    def record_visits(*args):
        shuffled_rows.extend(original_visits(*args).select("home", "row_id").collect())
        return original_visits(*args)

    baseline_model = fit_forest(train, 30, bootstrap=True)
    monkeypatch.setattr(NodeIndex, "visits", record_visits)
    monkeypatch.setattr("kinetrace.models.forest._MIN_NODE_ROWS", 40)
    monkeypatch.setattr("kinetrace.models.crown._LEVELS_PER_INDEX", 2)
    with changed_settings(spark, {MAX_GROUP_ROWS: train.row_count - 1}):
        distributed_model = fit_forest(train, 30, bootstrap=True)
    assert 0 < len(shuffled_rows) == len(set(shuffled_rows)) < 30 * train.row_count / 3
    assert_same_rows(
        distributed_model.score(movement_set.rows),
        baseline_model.score(movement_set.rows),
        tolerance=0,
    )


def test_forest_is_independent_of_partitioning(movement_set):
    train_df = movement_set.split("train")
    single_partition, multi_partition = (
        fit_forest(TrainRows.of(train_df.repartition(n)), 8, bootstrap=True)
        for n in (1, 5)
    )
    assert_same_rows(
        single_partition.score(movement_set.rows),
        multi_partition.score(movement_set.rows),
    )


@pytest.mark.parametrize(
    ("name", "row_count", "one_in"),
    [
        ("decision_tree", 5_000, 50),
        ("decision_tree", 2_000, 400),
        ("extra_trees", 101_000, 50),
    ],
)
def test_trees_isolate_rare_value_at_any_dataset_size(spark, name, row_count, one_in):
    df = spark.range(row_count).selectExpr(
        "id AS row_id",
        f"int(id % {one_in} = 0) AS label",
        f"array(IF(id % {one_in} = 0, 0.5D, id % 2)) AS features",
    )
    assert fit_classifier(name, df).score(df).where("prediction != label").count() == 0


@pytest.mark.parametrize("one_in", [3, 50])
def test_tree_isolates_repeated_value_in_high_cardinality_feature(spark, one_in):
    features_expr = f"array(IF(id % {one_in} = 0, 0D, id - 2500.5D), 7D) AS features"
    df = spark.range(5_000).selectExpr(
        "id AS row_id", f"int(id % {one_in} = 0) AS label", features_expr
    )
    model = fit_classifier("decision_tree", df)
    assert model.score(df).where("prediction != label").count() == 0
    negatives = np.array([row.features for row in df.where("label = 0").collect()])
    assert (
        np.bincount(to_bins(negatives, model.cuts)[0]).max() <= len(negatives) / 254 + 1
    )
    with changed_settings(
        spark,
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": 13},
    ):
        np.testing.assert_array_equal(
            TrainRows.of(df.repartition(3)).binned().cuts, model.cuts
        )


@pytest.mark.parametrize(
    ("tried", "bootstrap"), [(None, False), (None, True), (12, False)]
)
def test_forest_is_independent_of_size_limits_and_parallelism(
    spark, movement_set, monkeypatch, tried, bootstrap
):
    train = TrainRows.of(movement_set.split("train").repartition(3))
    baseline_model = fit_forest(train, 4, tried, bootstrap)
    monkeypatch.setattr(SparkContext, "defaultParallelism", 3)
    monkeypatch.setattr("kinetrace.operators.merging.FAN_IN", 2)
    with changed_settings(spark, {MAX_GROUP_ROWS: 20, MAX_BROADCAST_NODES: 150}):
        distributed_model = fit_forest(train, 4, tried, bootstrap)
    assert (
        len(baseline_model.waves) == 2 < len(distributed_model.waves)
        and baseline_model.crown.shape[1] == 4 < distributed_model.crown.shape[1]
    )
    assert_same_rows(
        distributed_model.score(movement_set.rows),
        baseline_model.score(movement_set.rows),
        tolerance=0,
    )
    np.testing.assert_allclose(
        distributed_model.importances(), baseline_model.importances()
    )


def test_blocks_are_recomputed_after_executor_loss(spark, movement_set):
    with Blocks(
        TrainRows.of(movement_set.split("train")), lambda features, classes: (features,)
    ) as blocks:
        blocks.update(lambda features: (features + 1,))
        expected = blocks.sum(lambda features: features.sum(axis=0))
        for cached_rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
            cached_rdd.unpersist(True)
        np.testing.assert_array_equal(
            blocks.sum(lambda features: features.sum(axis=0)), expected
        )


def test_stump_votes_are_derived_from_weighted_errors(movement_set, movement_vectors):
    model = fit_boosted_stumps(TrainRows.of(movement_set.split("train")), stump_count=8)
    is_train = movement_vectors.rows.split == "train"
    x = movement_vectors.x[is_train]
    y = movement_vectors.rows.label[is_train].to_numpy()
    weights = np.ones(len(y))
    assert len(model.votes) == 8
    for (feature, threshold, left, right), vote in zip(model.stumps, model.votes):
        misclassified = (
            model.labels[
                np.where(x[:, feature] <= model.cuts[feature, threshold], left, right)
            ]
            != y
        )
        error = weights[misclassified].sum() / weights.sum()
        assert vote == pytest.approx(
            np.log((1 - error) / error) + np.log(len(model.labels) - 1)
        )
        weights[misclassified] *= np.exp(vote)


def test_stumps_stop_early_when_perfect_or_no_better_than_chance(spark):
    separable_df = table(spark, [(0, [0.0]), (1, [1.0])])
    inseparable_df = table(spark, [(0, [0.0]), (1, [0.0]), (0, [1.0]), (1, [1.0])])
    assert [
        len(fit_classifier("boosted_stumps", df).votes)
        for df in (separable_df, inseparable_df)
    ] == [1, 0]


def test_more_boosting_stages_reduce_training_loss(movement_set):
    train_df = movement_set.split("train")
    models = [
        fit_gradient_boosting(TrainRows.of(train_df), stages, depth=3)
        for stages in (1, 4, 12)
    ]
    losses = [
        -np.log(collect_predictions(model, train_df).p_label).mean() for model in models
    ]
    assert np.log(len(models[0].labels)) > losses[0] > losses[1] > losses[2]
    assert models[0].values.shape == (1, len(models[0].labels), 2**3)


def test_fourier_features_approximate_rbf_kernel(movement_set, movement_vectors):
    model = fit_classifier("kernel_svm", movement_set.split("train"))
    x = movement_vectors.x[movement_vectors.rows.split == "train"]
    x_fourier = fourier_features(x, model.frequencies)[:, :-1]
    kernel = np.exp(
        -(brute_force.pairwise_distances(x, x) ** 2) / (x.shape[1] * x.var())
    )
    assert np.abs(x_fourier @ x_fourier.T - kernel).mean() < 0.05


def test_svm_minimises_hinge_objective(movement_set, movement_vectors):
    train = TrainRows.of(movement_set.split("train"))
    is_train = movement_vectors.rows.split == "train"
    classes = np.searchsorted(train.labels, movement_vectors.rows.label[is_train])
    for cost in (0.025, 1.0):
        model = fit_kernel_svm(train, cost)
        x_fourier = fourier_features(movement_vectors.x[is_train], model.frequencies)
        exact_weights = brute_force.fit_soft_margin_weights(x_fourier, classes, cost)
        min_objective = brute_force.hinge_objective(
            exact_weights, x_fourier, classes, cost
        )
        assert brute_force.hinge_objective(
            model.weights, x_fourier, classes, cost
        ) == pytest.approx(min_objective, rel=1e-3)
    with pytest.warns(RuntimeWarning, match="did not converge"):
        fit_kernel_svm(train, 1.0, max_passes=1)


@pytest.mark.parametrize("name", ["quadratic_discriminant", "gaussian_bayes"])
def test_raises_when_model_state_exceeds_broadcast_limit(spark, movement_set, name):
    with changed_settings(spark, {MAX_BROADCAST_BYTES: 1000}), pytest.raises(
        ValueError, match=MAX_BROADCAST_BYTES
    ):
        fit_classifier(name, movement_set.split("train")).score(movement_set.rows)


def test_out_of_fold_scoring_scales_to_1000_participants(spark):
    df = spark.range(22_000).selectExpr(
        "id AS row_id",
        "int(id % 1000) AS label",
        "int(id div 2000) AS minute_no",
        "array(id % 1000 + id % 7 / 70, double(id % 3)) AS features",
    )
    assert (
        fit_out_of_fold(df, "minute_no").score(df).where("prediction = label").count()
        == 22_000
    )


def test_neural_network_probabilities_match_mllib(movement_set):
    train = TrainRows.of(movement_set.split("train"))
    layers = [train.feature_count, 5, len(train.labels)]
    estimator = MultilayerPerceptronClassifier(
        labelCol="class_no", layers=layers, maxIter=5, seed=SEED
    )
    scored_rows = (
        estimator.fit(to_mllib_vectors(train))
        .transform(to_mllib_vectors(train))
        .collect()
    )
    model = fit_neural_network(train, units=5, iterations=5)
    actual = model.probabilities(np.array([row.features for row in scored_rows]))
    np.testing.assert_allclose(
        actual, [row.probability for row in scored_rows], rtol=1e-6
    )


@pytest.mark.parametrize(
    "name", [name for name in CLASSIFIERS if name != "gradient_boosting"]
)
def test_predicts_majority_class_when_features_are_constant(spark, name):
    df = table(spark, [(2, [0.3, 0.0])] * 3 + [(9, [0.3, 0.0])])
    model = fit_classifier(name, df)
    assert set(collect_sorted_rows(model.score(df), "prediction")) == {(2,)}


def test_single_class_model_predicts_its_class_and_empty_model_scores_no_rows(spark):
    df = table(spark, [(4, [0.0]), (6, [1.0])])
    single_class_model = fit_classifier("logistic_regression", df.where("label = 4"))
    assert collect_sorted_rows(
        single_class_model.score(df), "label", "prediction", "p_label"
    ) == [(4, 4, 1), (6, 4, 1e-15)]
    assert fit_classifier("extra_trees", df.limit(0)).score(df).count() == 0
