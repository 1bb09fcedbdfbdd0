"""Check that approximate results stay within their documented error bounds."""

import math

import numpy as np
import pytest

from kinetrace.operators.profiling import profile_columns
from kinetrace.operators.quantiles import approximate_quartiles
from kinetrace.plans import estimates
from kinetrace.plans.catalog_sql import ACCEPTED_FILES_SQL
from kinetrace.plans.features_sql import TRAFFIC_SIGNALS_SQL, bucketed_sql
from kinetrace.plans.profiles_sql import STAT_CELLS
from kinetrace.plans.training_sets import movement_training_sets
from kinetrace.study import POSE_COLUMNS
from tests.brute_force import Vectors, pairwise_distances
from tests.support import collect_sorted_rows, run_sql


def assert_within_rank_error(estimate, values, rank_error):
    count, *quartiles = estimate
    sorted_values = np.sort(values[np.isfinite(values)])
    assert count == len(sorted_values)
    for fraction, quartile in zip((0.25, 0.5, 0.75), quartiles, strict=True):
        if not count:
            assert quartile is None
            continue
        ranks = (
            math.floor((fraction - rank_error) * count),
            math.ceil((fraction + rank_error) * count) + 1,
        )
        low, high = sorted_values[np.clip(ranks, 1, count) - 1]
        assert low <= quartile <= high


def assert_groups_within_rank_error(
    actual_df, source_table, keys, channels, rank_error
):
    groups = dict(
        list(
            source_table.to_pandas()
            .melt(keys, channels, "channel")
            .groupby([*keys, "channel"])
            .value
        )
    )
    estimates_by_key = {row[:-4]: row[-4:] for row in collect_sorted_rows(actual_df)}
    assert estimates_by_key.keys() == groups.keys()
    for key, values in groups.items():
        assert_within_rank_error(estimates_by_key[key], values.to_numpy(), rank_error)


def test_quantile_sketch_is_within_rank_error_for_large_group(spark):
    values_df = spark.range(200_000, numPartitions=16).selectExpr(
        "1 AS key", "exp(sin(id) * 9) AS value"
    )
    (estimate,) = collect_sorted_rows(approximate_quartiles(values_df, ["key"], 0.005))
    assert_within_rank_error(
        estimate[1:], values_df.toArrow()["value"].to_numpy(), 0.005
    )


def test_bucket_quartiles(spark, study):
    actual_df = estimates.approx_bucket_quartiles(spark, study)
    source_table = run_sql(bucketed_sql(TRAFFIC_SIGNALS_SQL), study)
    assert_groups_within_rank_error(
        actual_df,
        source_table,
        ["recording_id", "bucket_no"],
        ["size", "size_rate"],
        0.01,
    )


def test_subject_pose_quartiles(spark, study):
    samples_sql = f"""
        SELECT DISTINCT * EXCLUDE (logged_at, enrolled_at) FROM movement_samples
        JOIN ({ACCEPTED_FILES_SQL}) USING (recording_id) JOIN participants USING (subject)"""
    actual_df = estimates.approx_subject_pose_quartiles(spark, study)
    assert_groups_within_rank_error(
        actual_df,
        run_sql(samples_sql, study),
        ["subject", "game"],
        list(POSE_COLUMNS),
        0.005,
    )


def test_column_variability_is_exact_for_empty_and_constant_columns(spark, study):
    counts_sql = f"""
        SELECT modality, game, column_name, count(*), count(DISTINCT number) + count(DISTINCT text)
        FROM ({STAT_CELLS}) GROUP BY ALL ORDER BY ALL"""
    expected = [tuple(row.values()) for row in run_sql(counts_sql, study).to_pylist()]
    actual = collect_sorted_rows(estimates.approx_column_variability(spark, study))
    assert [row[:4] for row in actual] == [row[:4] for row in expected]
    for (*_, row_count, estimate, percent, is_constant), (*_, distinct_count) in zip(
        actual, expected
    ):
        assert (
            min(estimate, 2) == min(distinct_count, 2)
            and abs(estimate - distinct_count) <= 2
        )
        assert is_constant == (distinct_count == 1) and percent == pytest.approx(
            100 * estimate / row_count
        )


def test_high_cardinality_distinct_counts_are_within_tolerance(spark):
    df = spark.range(300_000).selectExpr(
        "1 AS key", "id / 7 AS number", "string(id div 6) AS text"
    )
    actual = collect_sorted_rows(
        profile_columns(df, ["key"], ["number", "text"], True),
        "column_name",
        "distinct_estimate",
    )
    assert [estimate for _, estimate in actual] == pytest.approx(
        [300_000, 50_000], rel=0.04
    )


@pytest.mark.parametrize("scale", [None, "sf0.01"])
def test_approximate_nearest_neighbours_have_high_recall(spark, study, supplied, scale):
    data_dir = str(supplied / scale) if scale else study
    vectors = Vectors.of(movement_training_sets(spark, data_dir))
    train = vectors.rows[vectors.rows.split == "train"]
    actual = (
        estimates.approx_nearest_buckets(spark, data_dir)
        .toPandas()
        .sort_values(["row_id", "place"])
    )
    assert not actual.duplicated(["row_id", "neighbour_id"]).any()
    for split in ("test", "fast"):
        queries = vectors.rows[vectors.rows.split == split]
        neighbours = actual[actual.split == split]
        assert neighbours.row_id.tolist() == np.repeat(queries.row_id, 5).tolist()
        exact_distances = pairwise_distances(
            vectors.x[queries.index], vectors.x[train.index]
        )
        train_indices = np.searchsorted(train.row_id, neighbours.neighbour_id)
        assert (
            neighbours.neighbour_label.tolist()
            == train.label.iloc[train_indices].tolist()
        )
        reported_distances = neighbours.distance.to_numpy().reshape(-1, 5)
        np.testing.assert_allclose(
            reported_distances,
            np.take_along_axis(exact_distances, train_indices.reshape(-1, 5), axis=1),
        )
        assert (np.diff(reported_distances) >= 0).all()
        assert (
            reported_distances <= np.sort(exact_distances)[:, 4:5] + 1e-12
        ).mean() >= 0.9
