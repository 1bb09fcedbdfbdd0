"""Tests for per-sample signals and bucket statistics against hand-computed values."""

import numpy as np
import pandas as pd
import pytest

from kinetrace.functions.buckets import TimeBuckets
from kinetrace.functions.statistics import STATISTICS
from kinetrace.operators.frames import local_table
from kinetrace.operators.signals import (
    add_movement_signals,
    add_traffic_signals,
    bucketed_signals,
    order_by_time,
)
from kinetrace.operators.summaries import summarise
from kinetrace.study import DIRECTIONS, MOVEMENT, POSE_COLUMNS, TRAFFIC
from tests.support import collect_sorted_rows

KEY_SCHEMA = "recording_id bigint, seq bigint, time_s double"


def make_movement_df(spark, samples):
    """Build a movement DataFrame from (recording_id, time_s, head_x) tuples, with controllers at fixed offsets from the head."""
    rows = []
    for seq, (recording_id, time_s, head_x) in enumerate(samples):
        pose = dict.fromkeys(POSE_COLUMNS, 0.0) | {
            "left_pos_y": 4,
            "right_pos_y": 4,
            "right_pos_z": 12,
        }
        pose |= {
            "head_pos_x": head_x,
            "left_pos_x": head_x + 3,
            "right_pos_x": head_x + 3,
        }
        rows.append((recording_id, seq, time_s, *pose.values()))
    return local_table(
        spark,
        rows[::-1] * 2,
        KEY_SCHEMA + "".join(f", {name} double" for name in POSE_COLUMNS),
    )


@pytest.fixture
def packets(spark):
    records = [
        (0, 100, "UL"),
        (0.5, 200, "DL"),
        (0.5, 50, "UL"),
        (2.5, 400, "DL"),
        (10, 300, "DL"),
        (61, 102, "UL"),
    ]
    records += [(62, None, "UL"), (63, 7, None), (64, 8, "UL")]
    rows = [(1, seq, *record) for seq, record in enumerate(records)]
    return local_table(
        spark, rows[::-1] + rows[:2], f"{KEY_SCHEMA}, size bigint, direction string"
    )


def compute_statistics(spark, groups):
    rows = [
        (key, seq, 1.0, value)
        for key, values in enumerate(groups)
        for seq, value in enumerate(values)
    ]
    samples = order_by_time(local_table(spark, rows, f"{KEY_SCHEMA}, x double"))
    return [
        row[1:]
        for row in collect_sorted_rows(
            summarise(samples, ["x"]).statistics(), "recording_id", *STATISTICS
        )
    ]


def test_derivative_divides_backward_difference_by_forward_time_step(spark):
    samples_df = make_movement_df(spark, [(1, 0, 0), (1, 1, 2), (1, 3, 6), (1, 4, 12)])
    signals_df = add_movement_signals(order_by_time(samples_df)).rows
    assert collect_sorted_rows(
        signals_df, "seq", "head_pos_x_vel", "head_pos_x_acc", "head_speed"
    ) == [
        (0, None, None, None),
        (1, 1, None, 1),
        (2, 4, 3, 4),
        (3, 6, 2, 6),
    ]
    assert set(
        collect_sorted_rows(
            signals_df, "dist_left_head", "dist_right_head", "dist_left_right"
        )
    ) == {(5, 13, 12)}


def test_no_derivative_for_zero_time_steps_single_samples_or_null_timestamps(spark):
    samples = [
        (1, 0, 0),
        (1, 1, 1),
        (1, 1, 2),
        (1, None, 9),
        (1, 3, 4),
        (1, 4, float("nan")),
        (2, 5, 5),
    ]
    signals_df = add_movement_signals(
        order_by_time(make_movement_df(spark, samples))
    ).rows
    assert collect_sorted_rows(signals_df, "seq", "head_pos_x_vel") == [
        (0, None),
        (1, None),
        (2, 0.5),
        (4, 2),
        (5, None),
        (6, None),
    ]


def test_derivatives_use_adjacent_samples_outside_time_horizon(spark):
    samples_df = make_movement_df(
        spark, [(1, -20, 0), (1, 50, 8), (1, 58, 20), (1, 64, 0)]
    )
    signals_df = bucketed_signals(
        samples_df, MOVEMENT, buckets=TimeBuckets(horizon_minutes=1)
    ).rows
    assert collect_sorted_rows(signals_df, "seq", "head_pos_x_vel") == [(1, 1), (2, 2)]


def test_running_totals_are_per_direction_and_gaps_span_both_directions(packets):
    signals_df = add_traffic_signals(order_by_time(packets)).rows
    assert collect_sorted_rows(
        signals_df, "seq", "gap_s", "size_rate", "size_cumsum", "packet_count"
    ) == [
        (0, 0, None, 100, 1),
        (1, 0.5, 400, 200, 1),
        (2, 0, None, 150, 2),
        (3, 2, 200, 600, 2),
        (4, 7.5, 40, 900, 3),
        (5, 51, 2, 252, 3),
        (6, 1, None, None, 4),
        (7, 1, 7, None, None),
        (8, 1, 8, 260, 5),
    ]


def test_wide_summary_includes_quartiles_smallest_mode_and_zero_counts(packets):
    summary = summarise(
        bucketed_signals(packets, TRAFFIC, buckets=TimeBuckets(1)),
        ["size"],
        ["direction"],
    )
    columns = [
        "bucket_no",
        "size_mean",
        "size_p25",
        "size_p50",
        "size_p75",
        "direction_mode",
        "direction_count_ul",
    ]
    assert collect_sorted_rows(summary.wide({"direction": DIRECTIONS}), *columns) == [
        (0, 187.5, 87.5, 150, 250, "DL", 2),
        (1, 300, 300, 300, 300, "DL", 0),
    ]
    assert collect_sorted_rows(
        summary.wide({"direction": ["ul"]}, absent=None), "direction_count_ul"
    ) == [(None,), (2,)]


def test_statistics_handle_small_samples_and_constant_values(spark):
    groups = [
        [0.1] * 4,
        [3, 3, 3],
        [1, 2, None],
        [5, float("inf")],
        [None, float("nan")],
    ]
    assert compute_statistics(spark, groups) == [
        (0.1, 0, 0.1, 0.1, 0.1, 0.1, 0.1, 0, 0),
        (3, 0, 3, 3, 3, 3, 3, 0, None),
        (1.5, pytest.approx(0.5**0.5), 1, 1.25, 1.5, 1.75, 2, None, None),
        (5, None, 5, 5, 5, 5, 5, None, None),
        (None,) * 9,
    ]


def test_skewness_and_kurtosis_are_shift_and_scale_invariant(spark):
    values = pd.Series([1.0, 2, 4, 8, 16])
    for actual in compute_statistics(
        spark, [values, values + 1e12, values * 1e-120, values * 1e120]
    ):
        assert actual[-2:] == pytest.approx(
            (values.skew(), values.kurtosis()), rel=1e-12
        )


@pytest.mark.usefixtures("tight_limits")
def test_statistics_match_pandas_in_sparse_and_dense_buckets(spark):
    rng = np.random.default_rng(1)
    groups = [rng.lognormal(size=size) for size in (4, 20, 300)] + [
        rng.integers(3, size=200) * 1.0
    ]
    for values, actual in zip(
        map(pd.Series, groups), compute_statistics(spark, groups)
    ):
        assert actual == pytest.approx(
            (*values.describe().iloc[1:], values.skew(), values.kurtosis()), rel=1e-10
        )


@pytest.mark.usefixtures("tight_limits")
def test_categorical_and_numeric_columns_are_aggregated_independently(spark):
    rng = np.random.default_rng(3)
    samples_pdf = pd.DataFrame(
        {"recording_id": [0] * 12 + [1] * 300, "seq": range(312), "time_s": 1.0}
    )
    samples_pdf["x"] = np.where(samples_pdf.seq % 7 == 0, np.nan, rng.normal(size=312))
    samples_pdf["kind"] = rng.choice(np.array(["A b", "a/b", "c", None]), 312)
    samples_pdf["host"] = [f"h{host_id}" for host_id in rng.integers(150, size=312)]
    samples_df = local_table(
        spark,
        samples_pdf.itertuples(index=False),
        f"{KEY_SCHEMA}, x double, kind string, host string",
    )
    summary = summarise(order_by_time(samples_df), ["x"], ["kind", "host"])
    actual = sorted(summary.wide({"kind": ["a_b", "c"], "host": None}).collect())
    for row, (_, bucket) in zip(
        actual, samples_pdf.groupby("recording_id"), strict=True
    ):
        assert (row.x_mean, row.x_p50) == pytest.approx(
            (bucket.x.mean(), bucket.x.median())
        )
        assert (row.kind_mode, row.host_mode) == (
            bucket.kind.mode()[0],
            bucket.host.mode()[0],
        )
        assert row.kind_count_a_b == bucket.kind.isin(["A b", "a/b"]).sum()
        assert row.host_counts == bucket.host.value_counts().to_dict()
