"""Tests that partition sizing accounts for data size as well as row count."""

import pytest
from pyspark.sql.functions import spark_partition_id

from kinetrace.operators.signals import bucketed_signals
from kinetrace.operators.summaries import summarise
from kinetrace.study import MOVEMENT, POSE_COLUMNS, TRAFFIC
from tests.support import collect_sorted_rows


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch):
    monkeypatch.setattr("kinetrace.operators.slicing._TASK_CELLS", 3000)


def generate_samples(spark, *column_exprs):
    """Generate 100 samples per core, with two samples per recording."""
    ids_df = spark.range(100 * spark.sparkContext.defaultParallelism)
    return ids_df.selectExpr("id div 2 AS recording_id", "id AS seq", *column_exprs)


def count_buckets_per_partition(packed_df):
    return [
        count
        for _, count in collect_sorted_rows(
            packed_df.groupBy(spark_partition_id()).count()
        )
    ]


def test_long_strings_in_extra_columns_increase_partition_count(spark):
    note_expr = "IF(id % 2 = 0, repeat('x', 3000), NULL) AS `a.note`"
    packets_df = generate_samples(
        spark, "1D AS time_s", "id AS size", "'UL' AS direction", note_expr
    )
    modality = TRAFFIC.with_columns(packets_df.dtypes)
    partition_sizes = count_buckets_per_partition(
        summarise(bucketed_signals(packets_df, modality), ["size"], ["a.note"]).packed()
    )
    assert sum(partition_sizes) == packets_df.count() / 2 and max(partition_sizes) < 25


def test_sparse_buckets_increase_partition_count(spark):
    samples_df = generate_samples(
        spark,
        "id % 2 * 10D AS time_s",
        *(f"sin(id) AS {name}" for name in POSE_COLUMNS),
    )
    partition_sizes = count_buckets_per_partition(
        summarise(bucketed_signals(samples_df, MOVEMENT), MOVEMENT.signals).packed()
    )
    assert sum(partition_sizes) == samples_df.count() and max(partition_sizes) < 40
