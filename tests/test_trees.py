"""Tests that trees can split between any two values on every code path, and that thresholds and histograms merge exactly."""

from functools import partial

import numpy as np
import pandas as pd
import pytest

from kinetrace.models import value_counts
from kinetrace.models.binning import to_bins
from kinetrace.models.boosting import fit_gradient_boosting
from kinetrace.models.forest import (
    fit_decision_tree,
    fit_extra_trees,
    fit_random_forest,
)
from kinetrace.models.histograms import Histograms
from kinetrace.models.lineup import fit_classifier, load_model
from kinetrace.models.split_search import SplitSearch
from kinetrace.models.subtrees import LEAF, TreeParams, grow_subtree
from kinetrace.models.value_counts import Cells, fit_cuts
from kinetrace.operators.splits import TrainingSet
from kinetrace.plans.rules import decision_tree_rules, publish_tree
from kinetrace.session import MAX_BROADCAST_NODES, MAX_GROUP_ROWS, changed_settings
from tests import brute_force
from tests.support import make_block, collect_sorted_rows
from tests.test_models import assert_same_predictions, collect_predictions, table


def reference_tree_nodes(x, y, feature_names):
    nodes = brute_force.decision_tree(x, y)
    return sorted(
        (path, None if feature is None else feature_names[feature], *rest)
        for path, feature, *rest in nodes
    )


def purity(classes):
    return np.square(np.bincount(classes)).sum() / max(len(classes), 1)


@pytest.mark.parametrize("cells_at_once", [1 << 22, 400])
def test_exact_subtree_matches_exhaustive_threshold_search(monkeypatch, cells_at_once):
    monkeypatch.setattr("kinetrace.operators.matrices._BATCH_CELLS", cells_at_once)
    rng = np.random.default_rng(5)
    for cardinality in (2, 5, 1000):
        x = rng.integers(cardinality, size=(70, 4)) / 1000
        y = rng.integers(3, size=70)
        subtree, _ = grow_subtree(
            *make_block(x.T, y), np.arange(70), TreeParams(4, (True,), depth=99), key=0
        )
        level_order_nodes = sorted(
            brute_force.decision_tree(x, y), key=lambda node: (len(node[0]), node[0])
        )
        splits = [
            (None, None) if feature == LEAF else (feature, threshold)
            for feature, threshold in zip(*subtree[:2])
        ]
        assert splits == [node[1:3] for node in level_order_nodes]


def test_split_purity_never_exceeds_cell_upper_bound():
    rng = np.random.default_rng(6)
    for _ in range(60):
        classes = (
            np.arange(200) // 50 + rng.integers(rng.integers(1, 5), size=200)
        ) % 4
        cells = np.sort(rng.integers(25, size=200))
        histograms = Histograms.unpack(
            Histograms.of(np.zeros(200, int), classes, cells).pack()
        )
        [best_split], candidates = histograms.judge(
            np.zeros(1, int), with_prospects=True
        )
        purities = np.array(
            [purity(classes[:end]) + purity(classes[end:]) for end in range(1, 201)]
        )
        assert best_split["purity"] == pytest.approx(
            purities[:-1][np.diff(cells) > 0].max()
        )
        bounds = np.full(25, best_split["purity"])
        bounds[candidates["cell"]] = candidates["bound"]
        assert (purities <= bounds[cells] + 1e-9).all()
        assert list(best_split["leads"]) == [
            np.bincount(side).max()
            for side in np.split(classes, best_split["weights"][:1])
        ]


def test_value_counts_are_independent_of_merge_order():
    def count_values(values):
        distinct, counts = np.unique(values, return_counts=True)
        return Cells.merged([Cells(distinct, distinct, counts, 0)], 50)

    rng = np.random.default_rng(7)
    values = rng.permutation(np.append(rng.standard_cauchy(900), np.zeros(300)))
    for split_indices in ([10], [1, 2, 700], range(30, 1200, 30)):
        first, *rest = map(count_values, np.split(values, split_indices))
        np.testing.assert_equal(
            Cells.merged([Cells.merged(rest, 50), first], 50), count_values(values)
        )


@pytest.mark.parametrize(
    "limits",
    [{}, {MAX_GROUP_ROWS: 9, MAX_BROADCAST_NODES: 1}],
    ids=["in_a_task", "by_counts"],
)
@pytest.mark.parametrize(
    "fit",
    [fit_decision_tree, partial(fit_extra_trees, tree_count=1)],
    ids=["tree", "forest"],
)
def test_narrow_range_within_one_bin_gets_pure_leaf(spark, fit, limits):
    column_exprs = (
        "id AS row_id",
        "int(id BETWEEN 1002 AND 1006) AS label",
        "array(double(id)) AS features",
    )
    df = spark.range(4000, numPartitions=2).selectExpr(*column_exprs)
    with changed_settings(spark, limits):
        assert collect_sorted_rows(
            fit_classifier(fit, df).score(df).groupBy("p_label").count()
        ) == [(1, 4000)]


def test_rules_match_brute_force_and_model_is_saved(
    spark, study, traffic_set, traffic_vectors, tmp_path
):
    is_train = traffic_vectors.rows.split == "train"
    x = traffic_vectors.x[is_train]
    y = traffic_vectors.rows.label[is_train].to_numpy()
    assert collect_sorted_rows(
        decision_tree_rules(spark, study, str(tmp_path))
    ) == reference_tree_nodes(x, y, traffic_set.feature_names)
    saved_predictions = pd.read_parquet(
        tmp_path / "v00001" / "predictions"
    ).sort_values("row_id", ignore_index=True)
    saved_model = load_model(spark, f"{tmp_path}/v00001/model")
    assert_same_predictions(
        saved_predictions,
        collect_predictions(saved_model, traffic_set.split("test", "fast")),
    )


def test_rules_from_subtracted_and_refined_histograms_match_brute_force(
    spark, monkeypatch
):
    rng = np.random.default_rng(8)
    recorded_plans = []
    original_plan = SplitSearch._plan
    x = rng.normal(size=(900, 3)).round(3)[:, [0, 1, 1, 2]] * [1, 1, 1e6, 0]
    y = 5 * (x[:, 0] > 0.3) + (x[:, 1] + 0.1 * rng.normal(size=900) > 0)
    monkeypatch.setattr(
        SplitSearch,
        "_plan",
        lambda *args: recorded_plans.append(original_plan(*args)) or recorded_plans[-1],
    )
    with changed_settings(spark, {MAX_GROUP_ROWS: 250}):
        rules_df = publish_tree(
            TrainingSet(
                table(spark, zip(y.tolist(), x.tolist())).coalesce(2), list("abcd")
            )
        )
    assert collect_sorted_rows(rules_df) == reference_tree_nodes(x, y, "abcd")
    assert recorded_plans[1][0].is_counted.tolist() == [False] * 4 + [True] * 4


def test_rules_for_single_class_and_empty_training_sets(spark):
    df = table(spark, [(4, [0.0]), (4, [1.0])])
    assert collect_sorted_rows(publish_tree(TrainingSet(df, ["a"]))) == [
        ("T", None, None, 2, 4, 2)
    ]
    assert publish_tree(TrainingSet(df.limit(0), ["a"])).count() == 0


def test_binning_refines_dense_cluster_to_keep_bins_balanced(spark):
    values = np.where(
        np.arange(40_000) % 4,
        0.5 + np.arange(40_000) * 1e-13,
        np.arange(40_000) / 40_000,
    )
    df = spark.createDataFrame(pd.DataFrame({"value": values})).selectExpr(
        "array(value) AS features"
    )
    assert (
        np.bincount(to_bins(values[:, None], fit_cuts(df.coalesce(2), 1))[0]).max()
        < 1.2 * 40_000 / 256
    )
