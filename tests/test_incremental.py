"""Tests that incremental loads produce the same tables regardless of arrival order, batching or duplicate delivery."""

from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, lit

from kinetrace.operators.revisions import BUCKET
from kinetrace.operators.versions import current_rows
from kinetrace.plans import features_sql, ingest_sql, maintenance, maintenance_sql
from kinetrace.plans.catalog import accepted_recordings
from kinetrace.session import SNAPSHOT_BATCHES, changed_settings
from kinetrace.sources.batch_log import BatchLog
from kinetrace.sources.storage import write_table
from kinetrace.sources.tables import read_samples, read_stats, read_table
from kinetrace.streaming import recordings, recordings_sql, summaries, summaries_sql
from kinetrace.streaming.runner import Sink, process_available_data, read_inbox, replay
from kinetrace.study import MOVEMENT, TRAFFIC
from tests.support import (
    assert_same_rows,
    collect_sorted_rows,
    run_sql,
    write_filtered_study,
)


def ingest_batches(df, base_dir, sink, *conditions):
    for batch_no, condition in enumerate(conditions):
        write_table(df.where(condition), f"{base_dir}/inbox/{batch_no}")
        process_available_data(sink)


# Most rows arrive first, then a few late rows (at most one per bucket), then the remainder along with duplicates.
OUT_OF_ORDER_FILTERS = (
    "seq % 46 <> 0",
    "seq % 92 = 0",
    "seq % 46 = 0 OR seq < 20",
    "seq < 10",
)


def test_readers_see_only_committed_batches(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path))
    df = spark.range(3).selectExpr("id AS key", "'old' AS state")
    with pytest.raises(LookupError):
        log.read("states")
    assert log.apply(0, lambda batch: batch.write("states", df))
    log.begin(1).write("states", df.withColumn("state", lit("abandoned")))
    assert log.apply(
        1,
        lambda batch: batch.write(
            "states", df.limit(1).withColumn("state", lit("new"))
        ),
    )
    assert not log.apply(1, lambda batch: batch.write("states", df))
    assert collect_sorted_rows(
        BatchLog(spark, str(tmp_path)).latest("states", ["key"])
    ) == [(0, "new"), (1, "old"), (2, "old")]


def test_traffic_signals_handle_late_and_duplicate_packets(spark, study, tmp_path):
    packets = read_samples(spark, study, TRAFFIC)
    sink = recordings.traffic_signals_sink(
        read_inbox(spark, str(tmp_path), packets.schema), str(tmp_path)
    )
    ingest_batches(
        packets,
        tmp_path,
        sink,
        "seq % 46 <> 0 OR seq < 200",
        "seq % 92 = 0",
        "true",
        "seq < 10",
    )
    actual = sink.log.latest("signals", ["recording_id", "seq"])
    assert_same_rows(actual, run_sql(features_sql.TRAFFIC_SIGNALS_SQL, study))
    assert sink.log.read("signals").where("batch_no > 0 AND time_s < 100").isEmpty()


def test_traffic_buckets_handle_late_and_duplicate_packets(spark, study, tmp_path):
    packets = read_samples(spark, study, TRAFFIC)
    sink = recordings.traffic_buckets_sink(
        read_inbox(spark, str(tmp_path), packets.schema), str(tmp_path)
    )
    ingest_batches(packets, tmp_path, sink, *OUT_OF_ORDER_FILTERS)
    assert_same_rows(
        sink.log.latest("buckets", BUCKET),
        run_sql(recordings_sql.TRAFFIC_BUCKETS_SQL, study),
    )


def test_snapshots_compact_history_without_changing_results(spark, study, tmp_path):
    packets = read_samples(spark, study, TRAFFIC)
    sink = recordings.traffic_buckets_sink(
        read_inbox(spark, str(tmp_path), packets.schema), str(tmp_path)
    )
    with changed_settings(spark, {SNAPSHOT_BATCHES: 2}):
        ingest_batches(packets, tmp_path, sink, *OUT_OF_ORDER_FILTERS[:3])
    actual = sink.log.latest("buckets", BUCKET)
    assert_same_rows(actual, run_sql(recordings_sql.TRAFFIC_BUCKETS_SQL, study))
    input_files = [*actual.inputFiles(), *sink.log.read("ledger").inputFiles()]
    assert all("/snapshots/" in path or "batch_no=2" in path for path in input_files)


def test_late_samples_update_adjacent_buckets(spark, study, tmp_path):
    samples = read_samples(spark, study, MOVEMENT)
    recordings_df = accepted_recordings(spark, study, MOVEMENT)
    sink = recordings.movement_features_sink(
        read_inbox(spark, str(tmp_path), samples.schema), recordings_df, str(tmp_path)
    )
    ingest_batches(samples, tmp_path, sink, *OUT_OF_ORDER_FILTERS)
    assert_same_rows(
        sink.log.latest("features", BUCKET),
        run_sql(features_sql.MOVEMENT_FEATURES_SQL, study),
    )
    rows_per_batch = dict(
        collect_sorted_rows(sink.log.read("features").groupBy("batch_no").count())
    )
    assert rows_per_batch[1] < rows_per_batch[0] / 2 and 3 not in rows_per_batch


def test_newer_upload_replaces_samples_and_quarantine_in_any_arrival_order(
    spark, study, tmp_path
):
    uploads = read_table(spark, study, "uploads")
    sink = recordings.upload_ingest_sink(
        read_inbox(spark, str(tmp_path), uploads.schema), str(tmp_path)
    )
    ingest_batches(
        uploads, tmp_path, sink, "upload_id % 2 = 1", "true", "upload_id < 103"
    )
    assert_same_rows(
        recordings.get_upload_status(sink.log),
        run_sql(recordings_sql.UPLOAD_STATUS_SQL, study),
    )
    assert_same_rows(
        current_rows(sink.log, "quarantine"),
        run_sql(ingest_sql.REJECTED_UPLOADS_SQL, study),
    )
    packets = current_rows(sink.log, "traffic_packets").drop("upload_id")
    assert_same_rows(packets, run_sql(ingest_sql.INGESTED_TRAFFIC_SQL, study))


def test_crash_between_commit_and_checkpoint_does_not_double_count(
    spark, study, tmp_path
):
    stats = read_stats(spark, study, TRAFFIC)
    base_dir = str(tmp_path)
    sink = summaries.column_profile_sink(
        read_inbox(spark, base_dir, stats.schema), base_dir
    )

    def commit_then_crash(batch, df):
        sink.write(batch, df)
        batch.commit()
        raise RuntimeError("lost the cluster")

    with pytest.raises(StreamingQueryException):
        replay(
            stats,
            col("row_id"),
            base_dir,
            Sink(sink.stream, sink.log, commit_then_crash, "update"),
        )
    assert_same_rows(
        summaries.stream_column_profile(spark, study, base_dir),
        run_sql(summaries_sql.COLUMN_PROFILE_SQL, study),
    )


def test_enrolment_quarantines_all_rows_of_unknown_subjects(spark, study, tmp_path):
    summaries.stream_subject_enrolment(spark, study, str(tmp_path))
    unmatched_sql = "SELECT row_id FROM movement_stats ANTI JOIN participants ON subject = string_split(id_path, '/')[5]"
    quarantine_df = BatchLog(spark, f"{tmp_path}/unknown").read("quarantine")
    assert_same_rows(quarantine_df.select("row_id"), run_sql(unmatched_sql, study))


def test_upload_upsert_is_idempotent(spark, study, tmp_path):
    maintenance.upsert_uploaded_recordings(spark, study, str(tmp_path), batches=2)
    log = BatchLog(spark, str(tmp_path))
    log.apply(
        2,
        partial(
            maintenance.upsert_uploads, uploads=read_table(spark, study, "uploads")
        ),
    )
    assert_same_rows(
        current_rows(log, "features"),
        run_sql(maintenance_sql.UPLOADED_FEATURES_SQL, study),
    )


def test_late_packet_merge_is_idempotent(spark, study, tmp_path):
    maintenance.merge_late_packets(spark, study, str(tmp_path))
    log = BatchLog(spark, str(tmp_path))
    late_packets = maintenance.flag_late_rows(
        read_samples(spark, study, TRAFFIC)
    ).where("late")
    recordings_df = accepted_recordings(spark, study, TRAFFIC)
    log.apply(
        2,
        partial(
            maintenance.merge_packets, packets=late_packets, recordings=recordings_df
        ),
    )
    assert (
        log.read("features")
        .where("batch_no = 2 OR (batch_no = 0 AND late_packets > 0)")
        .isEmpty()
    )


def test_resumed_build_keeps_original_batching_and_skips_committed_batches(
    spark, study, tmp_path
):
    initial_build = maintenance.FeatureBuild(spark, study, str(tmp_path), portions=2)
    initial_build.log.apply(0, initial_build.write_portion)
    initial_commits = initial_build.log.committed()
    actual = maintenance.FeatureBuild(spark, study, str(tmp_path), portions=5).finish()
    assert_same_rows(actual, run_sql(features_sql.MOVEMENT_FEATURES_SQL, study))
    assert initial_build.log.committed().items() > initial_commits.items()

    files_before = set(tmp_path.rglob("*"))
    maintenance.resume_feature_build(spark, study, str(tmp_path))
    assert set(tmp_path.rglob("*")) == files_before


@pytest.mark.parametrize(
    ("job", "table", "earlier", "expected"),
    [
        (
            maintenance.upsert_uploaded_recordings,
            "uploads",
            "upload_id < 107",
            maintenance_sql.UPLOADED_FEATURES_SQL,
        ),
        (
            maintenance.merge_late_packets,
            "traffic_packets",
            "recording_id < 6",
            maintenance_sql.MERGED_TRAFFIC_FEATURES_SQL,
        ),
        (
            maintenance.resume_feature_build,
            "corpus_files",
            "file_id < 6",
            features_sql.MOVEMENT_FEATURES_SQL,
        ),
        (
            recordings.stream_traffic_buckets,
            "traffic_packets",
            "seq < 300",
            recordings_sql.TRAFFIC_BUCKETS_SQL,
        ),
    ],
    ids=["uploads", "packets", "recordings", "stream"],
)
def test_rerun_processes_newly_arrived_data(
    spark, study, tmp_path, job, table, earlier, expected
):
    job(spark, write_filtered_study(study, tmp_path, table, earlier), f"{tmp_path}/out")
    assert_same_rows(job(spark, study, f"{tmp_path}/out"), run_sql(expected, study))


def test_merge_matches_full_recompute_after_catalog_and_late_flags_change(
    spark, study, tmp_path
):
    before_dir = tmp_path / "before"
    after_dir = tmp_path / "after"
    for study_dir, catalog_filter in (
        (before_dir, "file_id >= 4"),
        (after_dir, "file_id NOT BETWEEN 4 AND 7"),
    ):
        study_dir.mkdir()
        write_filtered_study(study, study_dir, "corpus_files", catalog_filter)
    # The delayed packets are in order relative to each other, so they are only flagged late once the rest arrive.
    is_delayed = (
        "logged_at > (SELECT min(logged_at) + INTERVAL 2 HOUR FROM traffic_packets)"
    )
    write_filtered_study(
        str(before_dir),
        before_dir,
        "traffic_packets",
        f"{is_delayed} OR recording_id < 8",
    )
    maintenance.merge_late_packets(spark, str(before_dir), f"{tmp_path}/out")
    actual = maintenance.merge_late_packets(spark, str(after_dir), f"{tmp_path}/out")
    assert_same_rows(
        actual, run_sql(maintenance_sql.MERGED_TRAFFIC_FEATURES_SQL, str(after_dir))
    )
