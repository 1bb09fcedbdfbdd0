"""Check that per-task memory and shuffle volume stay bounded as tables grow, without changing the results."""

import tracemalloc
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, expr, spark_partition_id, sqrt

from kinetrace.models import boosting, forest
from kinetrace.models.base import TrainRows
from kinetrace.models.binning import gather_feature_values
from kinetrace.models.histograms import Histograms
from kinetrace.models.node_index import NodeIndex
from kinetrace.models.shortlists import Shortlists
from kinetrace.models.split_search import Nodes, SplitSearch, _HistogramPlan
from kinetrace.models.subtrees import TreeParams, grow_subtree
from kinetrace.models.svm import fourier_features
from kinetrace.operators.cogroup import cogroup_in_chunks
from kinetrace.operators.matrices import pack_rows, to_lists
from kinetrace.operators.revisions import record_samples
from kinetrace.operators.signals import (
    add_traffic_signals,
    bucketed_signals,
    order_by_time,
)
from kinetrace.operators.slicing import SLICE
from kinetrace.operators.splits import repartition_small_table
from kinetrace.operators.summaries import summarise
from kinetrace.plans.maintenance import flag_late_rows
from kinetrace.session import MAX_BROADCAST_NODES, MAX_GROUP_ROWS, changed_settings
from kinetrace.sources.batch_log import BatchLog
from kinetrace.study import MOVEMENT, POSE_COLUMNS, TRAFFIC
from tests.support import assert_same_rows, make_block, collect_sorted_rows


def generate_vectors(spark):
    columns = (
        "id AS row_id",
        "int(id % 3) AS label",
        "array(sin(id) + id % 3, cos(7 * id) + id % 3) AS features",
    )
    return spark.range(600, numPartitions=2).selectExpr(*columns)


def generate_packets(spark):
    """Generate skewed traffic data: one long recording and many short ones, with some duplicate packets."""
    columns = (
        "IF(id < 600, 0, id div 20) AS recording_id",
        "id AS seq",
        "id / 8 AS time_s",
        "id % 97 AS size",
    )
    return (
        spark.range(2000)
        .union(spark.range(50))
        .selectExpr(*columns, "IF(id % 3 = 0, 'UL', 'DL') AS direction")
    )


@contextmanager
def allocating_less_than(size):
    tracemalloc.start()
    try:
        yield
        assert tracemalloc.get_traced_memory()[1] < size
    finally:
        tracemalloc.stop()


def test_only_rows_with_identical_bins_are_ranked():
    values = np.array([[0, 1, 2, 3, 4.1, 4.2]])
    classes = np.array([0, 0, 1, 1, 0, 1])
    block, bin_edges = make_block(values, classes)
    subtree, _ = grow_subtree(
        block, bin_edges, np.arange(6), TreeParams(1, (False, True), depth=30), key=0
    )
    assert subtree.voter()(values, np.arange(6), 0)[1].tolist() == classes.tolist()
    assert "ranks" not in vars(block)


def test_wide_block_histograms_are_computed_in_chunks():
    rng = np.random.default_rng(1)
    feature_count = 200
    row_count = 20_000
    block, _ = make_block(
        rng.integers(9, size=(feature_count, row_count)),
        rng.integers(2, 5, size=row_count),
    )
    feature_ids = np.arange(feature_count)
    zeros = np.zeros(feature_count, int)
    plan = _HistogramPlan(zeros, feature_ids, feature_ids, zeros, zeros == 0, zeros - 1)
    with allocating_less_than(block.values.nbytes / 2):
        actual = Histograms.merged(
            plan.histograms(block, np.arange(row_count), np.zeros(row_count, int))
        )
    np.testing.assert_equal(
        actual, Histograms.of(feature_ids[:, None], block.classes, block.bins)
    )


def test_binned_rows_are_written_to_enough_files_for_parallel_reads(spark):
    with changed_settings(spark, {MAX_GROUP_ROWS: 599}):
        binned_df = TrainRows.of(generate_vectors(spark)).binned().rows
    assert (
        len(binned_df.inputFiles()) >= min(spark.sparkContext.defaultParallelism, 8)
        and binned_df.count() == 600
    )


def test_subtree_partition_holds_multiple_blocks_of_packed_rows(spark):
    vectors_df = generate_vectors(spark)
    train = TrainRows.of(vectors_df)
    baseline_model = forest.fit_forest(train, 5)
    with changed_settings(spark, {MAX_GROUP_ROWS: 400}):
        chunked_model = forest.fit_forest(train, 5)
    assert (
        chunked_model.subtrees.where("size(left) > 1").select("home").distinct().count()
        == 1
    )
    assert_same_rows(
        chunked_model.score(vectors_df), baseline_model.score(vectors_df), tolerance=0
    )


def test_votes_are_shuffled_per_tree_group_not_per_tree(spark, monkeypatch):
    vectors_df, vote_dfs = generate_vectors(spark), []
    model = forest.fit_forest(
        TrainRows.of(vectors_df),
        tree_count := 4 * spark.sparkContext.defaultParallelism,
    )
    expected_df, [node_count] = (
        model.score(vectors_df),
        model.subtrees.selectExpr("sum(size(left))").first(),
    )
    monkeypatch.setattr(
        forest,
        "cogroup_in_chunks",
        lambda *args: vote_dfs.append(cogroup_in_chunks(*args)) or vote_dfs[-1],
    )
    with changed_settings(spark, {MAX_BROADCAST_NODES: node_count - 1}):
        assert_same_rows(model.score(vectors_df), expected_df, tolerance=0)
    assert vote_dfs[0].count() <= 600 * tree_count / 4


@pytest.mark.parametrize(
    ("scale", "offset"), [(1, 0), (1e-9, 1), (1e60, 0), (1e-60, 0)]
)
def test_shortlists_are_exact_and_prune_candidates_beyond_search_radius(scale, offset):
    x = np.random.default_rng(2).standard_cauchy((400, 6)).round() * scale + offset
    ids = np.arange(400)
    candidates = pa.table(
        {
            "neighbour_id": ids,
            "class_no": 0 * ids,
            "cell": 0 * ids,
            "features": to_lists(x),
        }
    )
    queries = pa.table({"row_id": ids, "features": to_lists(x)})
    distances = np.linalg.norm(x[:, None] - x, axis=2)
    shortlists = Shortlists(queries, 5).meet(candidates[200:]).meet(candidates[:200])
    bounded_shortlists = Shortlists(
        queries.append_column("reach", pa.array(shortlists.reach)), 5
    ).meet(candidates[200:])
    assert len(bounded_shortlists.matches()) < 5 * 400
    for actual in (shortlists, bounded_shortlists.meet(candidates[:200])):
        assert (
            actual.matches()["neighbour_id"].to_pylist()
            == distances.argsort(kind="stable")[:, :5].ravel().tolist()
        )


@pytest.mark.parametrize(
    ("scale", "offset"), [(1, 0), (1e-9, 1), (1e60, 0), (1e-60, 0)]
)
@pytest.mark.parametrize("gap", [0, 1e4])
def test_principal_axis_pruning_skips_most_full_comparisons_and_stays_exact(
    monkeypatch, scale, offset, gap
):
    ids = np.arange(2400)
    full_scan_queries = []
    original_candidates = Shortlists._candidates
    x = (
        np.random.default_rng(4)
        .normal(scale=[6, 5, 4] + [0.3] * 7, size=(2400, 10))
        .round()
    )
    # A wide gap between two clusters becomes the only principal axis, which says nothing about intra-cluster distances.
    x = (x + gap * (ids[:, None] % 2)) * scale + offset
    candidates = pa.table(
        {
            "neighbour_id": ids,
            "class_no": 0 * ids,
            "cell": 0 * ids,
            "features": to_lists(x),
        }
    )
    shortlists = Shortlists(
        pa.table({"row_id": ids[::7], "features": to_lists(x[::7])}), 5
    ).meet(candidates[1201:])
    monkeypatch.setattr(
        Shortlists,
        "_candidates",
        lambda *args: full_scan_queries.extend(args[1]) or original_candidates(*args),
    )
    actual = (
        shortlists.meet(candidates.take(ids[1200::-1]))
        .matches()["neighbour_id"]
        .to_pylist()
    )
    assert (
        actual
        == np.linalg.norm(x[::7, None] - x, axis=2)
        .argsort(kind="stable")[:, :5]
        .ravel()
        .tolist()
    )
    assert len(full_scan_queries) == 343 if gap else len(full_scan_queries) < 35


def test_fourier_features_are_computed_without_copies():
    x, frequencies = np.random.default_rng(5).normal(size=(2, 500, 3))
    with allocating_less_than(2 * 500 * 1001 * 8):
        actual = fourier_features(x, frequencies.T)
    sinusoids = np.hstack(
        [np.cos(x @ frequencies.T), np.sin(x @ frequencies.T)]
    ) / np.sqrt(500)
    np.testing.assert_array_equal(actual, np.column_stack([sinusoids, np.ones(500)]))


def test_skewed_key_chunks_are_distributed_across_tasks(spark):
    skewed_df = spark.range(3000).selectExpr("id AS row_id", "id div 3000 AS key")
    lookup_df = spark.range(1).toDF("key")
    cogrouped_df = cogroup_in_chunks(
        skewed_df,
        lookup_df,
        ["key"],
        100,
        lambda chunk, _: chunk.select(["row_id"]),
        "row_id bigint",
    )
    partition_sizes = [
        size
        for _, size in collect_sorted_rows(
            cogrouped_df.groupBy(spark_partition_id()).count()
        )
    ]
    assert sum(partition_sizes) == 3000 and max(partition_sizes) < 600


@pytest.mark.parametrize(("level", "count"), [(0, 3001), (3, 3001), (5, 7)])
def test_batched_gradient_sums_match_per_feature_sums(level, count):
    rng, nodes = np.random.default_rng(3), np.ones((4, count), int)
    bins = rng.integers(256, size=(7, count), dtype=np.uint8)
    cells = rng.integers(5, size=(7, count))
    stage = boosting.Stage(
        rng.integers(7, size=(4, 64)),
        rng.integers(256, size=(4, 64), dtype=np.uint8),
        None,
    )
    for _ in range(level):
        features, thresholds = (
            np.take_along_axis(node_values, nodes, 1) for node_values in stage[:2]
        )
        nodes = 2 * nodes + (bins[features, np.arange(count)] > thresholds)
    nodes += np.arange(-1, 3)[:, None] << level
    np.testing.assert_array_equal(stage.descend(bins, level), nodes)
    derivatives = rng.normal(size=(2, 4, count))
    expected = [
        [
            np.bincount((5 * nodes + cell_ids).ravel(), weights.ravel(), 20 << level)
            for cell_ids in cells
        ]
        for weights in derivatives
    ]
    actual = boosting._sum_by_cell(
        derivatives[0] + 1j * derivatives[1], nodes, level, cells
    )
    np.testing.assert_allclose(actual.reshape(2, 7, -1), expected, rtol=1e-6)


@pytest.mark.parametrize("group_rows", [1000, 300])
def test_signal_partition_count_scales_with_table_size(spark, monkeypatch, group_rows):
    packets_df = generate_packets(spark)
    expected_df = add_traffic_signals(order_by_time(packets_df)).rows
    monkeypatch.setattr("kinetrace.operators.slicing._TASK_CELLS", 600)
    with changed_settings(spark, {MAX_GROUP_ROWS: group_rows}):
        actual_df = add_traffic_signals(order_by_time(packets_df)).rows
    assert actual_df.rdd.getNumPartitions() > 20
    assert_same_rows(actual_df.drop(SLICE), expected_df, tolerance=0)


def test_large_batch_is_deduplicated_across_many_tasks(spark, monkeypatch, tmp_path):
    monkeypatch.setattr("kinetrace.operators.slicing._TASK_CELLS", 600)
    log = BatchLog(spark, str(tmp_path))
    log.append(lambda batch: record_samples(batch, generate_packets(spark), TRAFFIC))
    assert (
        len(log.read("samples").inputFiles()) > 20
        and log.read("samples").count() == 2000
    )


@pytest.mark.parametrize("words", [1, 1 << 18])
def test_unrevised_rows_are_not_shuffled(spark, monkeypatch, tmp_path, words):
    monkeypatch.setattr("kinetrace.sources.batch_log._BITMAP_WORDS", words)
    log = BatchLog(spark, str(tmp_path))
    df = spark.range(400).selectExpr("nullif(id div 2, 0) AS key", "id AS value")
    log.append(lambda batch: batch.write("table", df))
    log.append(lambda batch: batch.write("table", df.where("value IN (0, 3)")))
    latest_df = log.latest("table", ["key"])
    assert_same_rows(latest_df, df.where("value NOT IN (1, 2)"))
    unrevised_plan = (
        latest_df._jdf.queryExecution().optimizedPlan().children().head().toString()
    )
    assert "Window" not in unrevised_plan


def test_routed_row_memory_is_proportional_to_binned_size():
    bins = np.full((5000, 100), 7, np.uint8)
    bin_edges = np.tile(np.arange(255) + 0.5, (100, 1))
    columns = {
        "row_id": np.arange(5000),
        "class_no": np.zeros(5000, np.int32),
        "bins": pack_rows(bins),
    }
    batch = pa.record_batch(
        columns
        | {"features": [[7.25] * 100] + [None] * 4999, "roots": [[3], [3, 5]] * 2500}
    )
    with allocating_less_than(3 * 40 * bins.nbytes):
        block, rows_by_root = forest._load_routed_rows(iter([batch] * 40), bin_edges)
    assert gather_feature_values(
        block.values, np.arange(3), np.array([0, 1, 195_000])
    ).tolist() == [7.25, 7.5, 7.25]
    np.testing.assert_array_equal(
        np.concatenate(rows_by_root[5]), np.arange(1, 200_000, 2)
    )


def test_raw_feature_values_are_stored_only_on_demand(spark):
    binned = TrainRows.of(generate_vectors(spark)).binned()
    assert binned.rows.where("features IS NOT NULL").isEmpty()
    assert binned.exact_rows().where("features IS NOT NULL").count() == 600


def test_wide_table_large_enough_for_all_cores_is_not_repartitioned(spark):
    wide_df = spark.range(1).selectExpr(*(f"id AS feature_{i}" for i in range(500)))
    assert (
        repartition_small_table(
            wide_df, 10_000 * spark.sparkContext.defaultParallelism, "feature_0"
        )
        is wide_df
    )


@pytest.fixture
def many_small_partitions(spark, monkeypatch):
    """Lower the per-task cell limit and make shuffle partitions small enough for Spark to coalesce them."""
    monkeypatch.setattr("kinetrace.operators.slicing._TASK_CELLS", 600)
    with changed_settings(spark, {"spark.sql.shuffle.partitions": 64}):
        yield


@pytest.mark.usefixtures("many_small_partitions")
def test_late_row_detection_stays_parallel_despite_partition_coalescing(spark):
    flagged_df = flag_late_rows(
        generate_packets(spark).withColumn("logged_at", expr("IF(seq = 5, 9999, seq)"))
    )
    assert flagged_df.rdd.getNumPartitions() > 20 and collect_sorted_rows(
        flagged_df.where("late"), "seq"
    ) == [(5,), (5,)]


def test_forest_larger_than_one_tree_group_is_not_broadcast(spark, monkeypatch):
    vectors_df = generate_vectors(spark)
    model = forest.fit_random_forest(TrainRows.of(vectors_df), 4)
    expected_df, [node_count] = (
        model.score(vectors_df),
        model.subtrees.selectExpr("sum(size(left))").first(),
    )
    monkeypatch.delattr(forest.ForestModel, "_with_broadcast_subtrees")
    with changed_settings(spark, {MAX_BROADCAST_NODES: 2 * node_count}):
        assert_same_rows(model.score(vectors_df), expected_df, tolerance=0)


@pytest.mark.usefixtures("many_small_partitions")
def test_extra_columns_are_summarised_in_bounded_tasks(spark):
    packets_df = generate_packets(spark).withColumns(
        {"airtime": sqrt("size"), "is_bulk": col("size") > 50}
    )
    modality = TRAFFIC.with_columns(packets_df.dtypes)
    packed_df = summarise(
        bucketed_signals(packets_df, modality), modality.channels, modality.categories
    ).packed()
    assert packed_df.rdd.getNumPartitions() > 20


@pytest.mark.usefixtures("many_small_partitions")
def test_movement_is_summarised_in_bounded_tasks(spark):
    pose_exprs = (f"sin(id) AS {name}" for name in POSE_COLUMNS)
    samples_df = spark.range(800).selectExpr(
        "id div 20 AS recording_id", "id AS seq", "id / 8 AS time_s", *pose_exprs
    )
    assert (
        summarise(bucketed_signals(samples_df, MOVEMENT), MOVEMENT.signals)
        .packed()
        .rdd.getNumPartitions()
        > 20
    )


@pytest.mark.parametrize("weight", [400_000, 4_000_000])
def test_large_node_histograms_are_evaluated_in_small_groups(spark, weight):
    root = np.zeros(1, int)
    index = NodeIndex(spark.range(1), np.zeros((4000, 255)), None, None)
    search = SplitSearch(
        index, None, Nodes(root + weight, root, root), None, None, most_entries=500_000
    )
    plan, _ = search._plan(root, np.arange(4000)[None], None)
    assert np.bincount(plan.group).max() <= 2
