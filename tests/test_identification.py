"""Tests for subject identification from raw recordings and for posture fingerprints."""

from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import avg, col

from kinetrace.operators.posture import posture_fingerprints
from kinetrace.plans import identification
from kinetrace.plans.features_sql import (
    CATEGORY_COUNTS_SQL,
    CATEGORY_MODES_SQL,
    MOVEMENT_FEATURES_SQL,
)
from kinetrace.plans.fingerprints import movement_fingerprints
from kinetrace.sources.tables import read_samples
from kinetrace.study import MOVEMENT, POSE_COLUMNS
from tests import brute_force
from tests.odd_study import PARTICIPANTS, PLAYERS
from tests.support import assert_same_rows, collect_sorted_rows, run_sql


def test_new_recordings_are_scored_with_slow_game_model(
    spark, study, movement_set, movement_vectors
):
    bucket_keys = ["recording_id", "bucket_no"]
    long_pdf = run_sql(MOVEMENT_FEATURES_SQL, study).to_pandas()
    wide_pdf = long_pdf.pivot(
        index=bucket_keys, columns="channel", values=["mean", "p50", "max"]
    )
    wide_pdf.columns = [
        f"{channel}_{statistic}" for statistic, channel in wide_pdf.columns
    ]
    modes = run_sql(
        f"FROM ({CATEGORY_MODES_SQL}) WHERE column_name = 'touch_button'", study
    ).to_pandas()
    counts = run_sql(
        f"FROM ({CATEGORY_COUNTS_SQL}) WHERE slug = 'a'", study
    ).to_pandas()
    wide_pdf["touch_button_count_a"] = counts.set_index(bucket_keys).occurrences

    slow_stats = (
        pd.read_parquet(Path(study) / "movement_stats.parquet")
        .query("game == 'slow'")
        .replace(np.inf, np.nan)
    )
    numeric_stats = slow_stats.select_dtypes("number")
    scaled_pdf = (
        (wide_pdf - numeric_stats.min()) / (numeric_stats.max() - numeric_stats.min())
    ).copy()
    codes = {
        category: code
        for code, category in enumerate(
            sorted(set(slow_stats.touch_button_mode.fillna("nan")))
        )
    }
    scaled_pdf["touch_button_mode"] = (
        modes.set_index(bucket_keys).mode_value.fillna("nan").map(codes)
    )

    train = movement_vectors.rows[movement_vectors.rows.split == "train"]
    x_test = scaled_pdf[movement_set.feature_names].fillna(0).to_numpy()
    probabilities = brute_force.linear_discriminant(
        movement_vectors.x[train.index], train.label.to_numpy(), x_test
    )
    predictions = pd.Series(
        np.unique(train.label)[probabilities.argmax(axis=1)], scaled_pdf.index
    )
    subjects = dict(zip(long_pdf.recording_id, long_pdf.subject))
    expected = []
    for recording_id, labels in predictions.groupby("recording_id"):
        top_label, votes = brute_force.rank_votes(labels)[0]
        expected.append(
            (
                recording_id,
                subjects[recording_id],
                len(labels),
                sorted(PARTICIPANTS)[top_label],
                votes,
            )
        )
    assert (
        collect_sorted_rows(identification.identify_new_recordings(spark, study))
        == expected
    )


def test_uploaded_and_stored_recordings_get_same_predictions(spark, study, tmp_path):
    samples = pd.read_parquet(f"{study}/movement_samples.parquet").drop_duplicates(
        ["recording_id", "seq"]
    )
    # Empty CSV cells are read as null, so replace the empty category with a placeholder that also sorts first.
    samples["touch_button"] = samples.touch_button.replace("", "!")
    files = pd.read_parquet(f"{study}/corpus_files.parquet").set_index("file_id")
    uploads = [
        (
            recording_id,
            *files.loc[recording_id],
            group.sort_values("seq")[list(MOVEMENT.columns)]
            .to_csv(index=False)
            .replace("inf", ""),
        )
        for recording_id, group in samples.groupby("recording_id")
    ]
    uploads_pdf = pd.DataFrame(
        uploads, columns=["upload_id", "file_path", "uploaded_at", "csv_text"]
    )
    uploads_pdf.to_parquet(tmp_path / "uploads.parquet", coerce_timestamps="us")
    for name in ("movement_stats", "participants"):
        (tmp_path / f"{name}.parquet").symlink_to(f"{study}/{name}.parquet")

    stored_results = collect_sorted_rows(
        identification.identify_new_recordings(spark, study)
    )
    upload_results = collect_sorted_rows(
        identification.identify_uploaded_recordings(spark, str(tmp_path))
    )
    assert upload_results == sorted(
        (files.file_path[recording_id], *rest) for recording_id, *rest in stored_results
    )


def test_model_uses_extra_column_from_uploads(spark, study, tmp_path):
    # Synthetic data: two subjects who differ only in battery level.
    def make_csv(battery_pct):
        lines = (
            ",".join(map(str, [time, *[0] * 18, battery_pct + time % 7]))
            for time in range(0, 600, 4)
        )
        return "\n".join([",".join([*MOVEMENT.required, "battery_pct"]), *lines])

    paths = [f"{subject}/a_slow_movement.csv" for subject in PLAYERS[:2]]
    columns = {
        "upload_id": [1, 2],
        "file_path": paths,
        "uploaded_at": pd.Timestamp(0, tz="UTC"),
    }
    uploads_pdf = pd.DataFrame({**columns, "csv_text": [make_csv(20), make_csv(80)]})
    uploads_pdf.to_parquet(tmp_path / "uploads.parquet", coerce_timestamps="us")
    stats = [
        (
            row_id,
            "slow",
            f"./store/raw/a/{PLAYERS[row_id % 2]}",
            row_id // 4 + 1,
            22 + 60 * (row_id % 2) + row_id % 3 / 2,
        )
        for row_id in range(40)
    ]
    stats_columns = ["row_id", "game", "id_path", "time_interval", "battery_pct_mean"]
    pd.DataFrame(stats, columns=stats_columns).to_parquet(
        tmp_path / "movement_stats.parquet"
    )
    (tmp_path / "participants.parquet").symlink_to(f"{study}/participants.parquet")
    actual = identification.identify_uploaded_recordings(spark, str(tmp_path))
    assert collect_sorted_rows(
        actual, "subject", "predicted_subject", "votes"
    ) == sorted((subject, subject, 60) for subject in PLAYERS[:2])


def test_fingerprints_are_invariant_to_translation_and_angle_wrapping(spark, study):
    samples = read_samples(spark, study, MOVEMENT)
    shifted_df = samples.withColumns(
        {name: col(name) + (360 if "orient" in name else 2.5) for name in POSE_COLUMNS}
    )
    assert_same_rows(posture_fingerprints(shifted_df), posture_fingerprints(samples))


@pytest.mark.parametrize("minutes", [29_000_000, -100])
def test_fingerprints_are_invariant_to_whole_minute_offsets(spark, study, minutes):
    samples = read_samples(spark, study, MOVEMENT).where("time_s < 1000")
    shifted_df = posture_fingerprints(
        samples.withColumn("time_s", col("time_s") + 60 * minutes)
    )
    assert_same_rows(
        shifted_df.withColumn("minute_no", col("minute_no") - minutes),
        posture_fingerprints(samples),
    )


def test_fingerprints_are_robust_to_game_speed_and_corruption(
    spark, supplied, tmp_path
):
    source_dir = supplied / "sf0.01"
    files = pd.read_parquet(source_dir / "corpus_files.parquet")
    samples = pd.read_parquet(source_dir / "movement_samples.parquet")
    is_fast = samples.recording_id.isin(
        files[files.file_path.str.contains("fast")].file_id
    )
    # Synthetic perturbation: run the fast game at double speed and corrupt every twelfth sample in it.
    samples.loc[is_fast, "time_s"] /= 2
    is_corrupt = is_fast & (samples.seq % 12 == 0)
    noise = np.random.default_rng(4).uniform(
        -500, 500, (is_corrupt.sum(), len(POSE_COLUMNS))
    )
    samples.loc[is_corrupt, list(POSE_COLUMNS)] = noise
    samples.to_parquet(tmp_path / "movement_samples.parquet")
    for name in ("corpus_files", "participants"):
        (tmp_path / f"{name}.parquet").symlink_to(source_dir / f"{name}.parquet")

    match_rates = (
        movement_fingerprints(spark, str(tmp_path))
        .groupBy("split")
        .agg(avg(col("is_match").cast("int")))
    )
    assert min(rate for _, rate in collect_sorted_rows(match_rates)) > 0.9
