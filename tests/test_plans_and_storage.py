"""Tests for physical plans, shared storage and missing-value policies."""

from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException, SparkRuntimeException

from kinetrace.operators.frames import local_table
from kinetrace.operators.signals import bucketed_signals
from kinetrace.operators.splits import assemble_features, temporal_split
from kinetrace.operators.summaries import summarise
from kinetrace.plans.catalog import accepted_recordings
from kinetrace.plans.features import feature_table
from kinetrace.session import MAX_GROUP_ROWS, changed_settings
from kinetrace.sources.storage import (
    get_current_version_path,
    materialise,
    publish_version,
    get_checkpoint_dir,
    write_table,
)
from kinetrace.sources.tables import read_samples
from kinetrace.study import MODALITIES
from tests.support import get_physical_plan, collect_sorted_rows


@pytest.mark.parametrize("modality", MODALITIES, ids=lambda modality: modality.name)
def test_wide_features_use_one_scan_one_shuffle_and_no_python_udfs(
    spark, study, modality
):
    signals = bucketed_signals(read_samples(spark, study, modality), modality)
    plan = get_physical_plan(
        summarise(signals, modality.channels, modality.categories).wide({})
    )
    assert plan.count("FileScan") == plan.count("Exchange") == 1
    assert "SortAggregate" in plan
    assert "Python" not in plan and "Arrow" not in plan


@pytest.mark.parametrize(("group_rows", "most_scans"), [(100_000, 2), (150, 3)])
@pytest.mark.parametrize("modality", MODALITIES, ids=lambda modality: modality.name)
def test_feature_table_scans_samples_expected_number_of_times(
    spark, study, modality, group_rows, most_scans
):
    samples_df = read_samples(spark, study, modality)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    with changed_settings(spark, {MAX_GROUP_ROWS: group_rows}):
        instrumented_df = samples_df.mapInArrow(count_rows, samples_df.schema)
        assert (
            feature_table(
                instrumented_df, accepted_recordings(spark, study, modality), modality
            ).count()
            > 0
        )
    assert rows_read.value == most_scans * samples_df.count()


def test_materialise_truncates_lineage_using_checkpoint_dir(spark):
    materialised_df = materialise(spark.range(3), "numbers")
    assert all(
        get_checkpoint_dir(spark).removeprefix("file:") in file
        for file in materialised_df.inputFiles()
    )


def test_write_table_does_not_overwrite_existing_table(spark, tmp_path):
    write_table(spark.range(3), f"{tmp_path}/numbers")
    with pytest.raises(AnalysisException, match="already exists"):
        write_table(spark.range(1), f"{tmp_path}/numbers")


def test_failed_publish_keeps_previous_version_current(spark, tmp_path):
    def write_then_fail(path):
        write_table(spark.range(2), path)
        raise RuntimeError("lost the cluster")

    def count_current_rows():
        return spark.read.parquet(
            get_current_version_path(spark, str(tmp_path))
        ).count()

    publish_version(
        spark, str(tmp_path), lambda path: write_table(spark.range(1), path)
    )
    with pytest.raises(RuntimeError):
        publish_version(spark, str(tmp_path), write_then_fail)
    assert count_current_rows() == 1
    publish_version(
        spark, str(tmp_path), lambda path: write_table(spark.range(3), path)
    )
    assert count_current_rows() == 3


def test_cluster_requires_configured_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert get_checkpoint_dir(configured_session) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_temporal_split_uses_minute_rank_not_minute_number(spark):
    minutes = [("slow", minute) for minute in range(24, 0, -2)] + [("fast", 1)]
    df = local_table(spark, minutes, "game string, minute_no int")
    splits = [
        split
        for _, split in collect_sorted_rows(df.select("minute_no", temporal_split(df)))
    ]
    assert splits == ["fast", *["train"] * 8, *["test"] * 2, *["unused"] * 2]


def test_assemble_features_fills_drops_or_fails_on_missing_values(spark):
    df = local_table(spark, [(1, 0.5, 2), (2, None, 3)], "key int, a double, b int")
    assert collect_sorted_rows(assemble_features(df, ["a", "b"], ["key"])) == [
        (1, [0.5, 2]),
        (2, [0, 3]),
    ]
    assert collect_sorted_rows(assemble_features(df, ["a", "b"], ["key"], "drop")) == [
        (1, [0.5, 2])
    ]
    with pytest.raises(SparkRuntimeException, match="missing"):
        assemble_features(df, ["a", "b"], ["key"], "fail").collect()
