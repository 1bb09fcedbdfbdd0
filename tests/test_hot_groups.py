"""Tests that operators stay exact and keep task sizes bounded under data skew."""

import numpy as np
import pytest
from pyspark.sql.functions import col, spark_partition_id

from kinetrace.operators.frames import collect_bounded, local_table, materialise_lookup
from kinetrace.operators.quantiles import exact_five_numbers
from kinetrace.operators.ranking import running_totals, sorted_codes
from kinetrace.operators.skew import salted_join
from kinetrace.operators.slicing import IS_OVERLAP, SLICE, slice_groups
from kinetrace.session import changed_settings
from tests.support import collect_sorted_rows

pytestmark = pytest.mark.usefixtures("tight_limits")

TIME_DISTRIBUTIONS = {
    "even": np.arange(200.0),
    "stuck": np.zeros(120),
    "outliers": np.array([-1e308, *np.arange(100.0), 1e308]),
    "small": np.arange(5.0),
}


@pytest.fixture
def sliced(spark):
    rows = [
        (name, float(time), seq)
        for name, times in TIME_DISTRIBUTIONS.items()
        for seq, time in enumerate(times)
    ]
    df = local_table(
        spark, rows + [rows[7]] * 90, "key string, time double, seq bigint"
    )
    return slice_groups(df, ["key"], ["time", "seq"])


def test_slices_are_bounded_contiguous_and_complete(sliced):
    pdf = sliced.rows.toPandas().sort_values(["key", "time", "seq"])
    assert pdf.groupby(["key", SLICE]).size().max() <= 25
    assert len(pdf.drop_duplicates()) == sum(map(len, TIME_DISTRIBUTIONS.values()))
    assert all(group[SLICE].is_monotonic_increasing for _, group in pdf.groupby("key"))
    assert set(pdf[pdf.key == "small"][SLICE]) == {""}


def test_overlap_rows_preserve_lag_and_lead_across_slices(sliced):
    over_clause = f"OVER ({sliced.over()})"
    df = sliced.with_neighbours(before=2, after=1).selectExpr(
        "*", f"lag(seq, 2) {over_clause} a", f"lead(seq) {over_clause} b"
    )
    assert collect_sorted_rows(df.where(~col(IS_OVERLAP)), "key", "seq", "a", "b") == [
        (
            name,
            seq,
            seq - 2 if seq >= 2 else None,
            seq + 1 if seq + 1 < len(TIME_DISTRIBUTIONS[name]) else None,
        )
        for name in sorted(TIME_DISTRIBUTIONS)
        for seq in range(len(TIME_DISTRIBUTIONS[name]))
    ]


def test_quartiles_are_exact_after_multiple_refinement_passes(spark):
    rng = np.random.default_rng(2)
    groups = [
        rng.standard_cauchy(30_002),
        np.append(np.zeros(5_000), rng.random(5_000)),
        rng.integers(4, size=9_000) * 1.0,
        np.arange(40_000.0) ** 2,
        np.array([2.0, 1.0]),
        np.array([7.0]),
    ]
    sorted_runs = [
        (key, sorted(run))
        for key, values in enumerate(groups)
        for run in np.split(values, [1, 40, 4_000])
    ]
    actual = collect_sorted_rows(
        exact_five_numbers(
            local_table(spark, sorted_runs, "key int, value array<double>"), ["key"]
        )
    )
    for (_, *quantiles), values in zip(actual, groups, strict=True):
        assert quantiles == pytest.approx(
            np.quantile(values, [0, 0.25, 0.5, 0.75, 1]), rel=1e-13
        )


def test_running_totals_accumulate_across_range_partitions(spark):
    df = spark.range(500).selectExpr("id < 490 AS key", "id", "id AS amount")
    with changed_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        totals = collect_sorted_rows(
            running_totals(df, ["key"], "id", ["amount"], largest_group=490),
            "id",
            "amount",
        )
    assert [total for _, total in totals] == [
        *np.arange(490).cumsum(),
        *np.arange(490, 500).cumsum(),
    ]


@pytest.mark.parametrize(
    "texts", [["b", "a"], ["user2", "user10", "", "Z", "\U0001f600", "\uffee", "é"]]
)
def test_codes_follow_code_point_order_for_small_and_large_tables(spark, texts):
    codes_df = sorted_codes(
        local_table(spark, zip(texts * 2), "text string"), [], "text"
    )
    assert collect_sorted_rows(codes_df, "code", "text") == list(
        enumerate(sorted(texts))
    )


def test_salted_join_distributes_hot_key_across_partitions(spark):
    skewed_df = spark.range(9000).selectExpr("id", "IF(id % 3 = 0, id, -1) AS key")
    lookup_df = spark.range(-1, 30).selectExpr("id AS key", "id * 2 AS value")
    shuffle_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with changed_settings(spark, shuffle_conf):
        joined_pdf = (
            salted_join(skewed_df, lookup_df, ["key"], "id", "left")
            .withColumn("task", spark_partition_id())
            .toPandas()
        )
    assert (
        sorted(joined_pdf.id) == list(range(9000)) and joined_pdf.value.count() == 6010
    )
    assert joined_pdf.task.value_counts().max() < 4000


def test_only_small_dataframes_are_broadcast_or_collected(spark):
    assert not materialise_lookup(spark.range(3), "small").inputFiles()
    assert materialise_lookup(spark.range(4), "large").inputFiles()
    with pytest.raises(ValueError, match="More than 3 things"):
        collect_bounded(spark.range(4), 3, "things")
