"""Tests for study results from raw and cleaned inputs, and for reuse of persisted stages."""

import numpy as np
import pandas as pd
import pytest

from kinetrace.cli import main
from kinetrace.models.lineup import load_model
from kinetrace.operators.splits import read_feature_names
from kinetrace.plans.features_sql import MOVEMENT_FEATURES_SQL, TRAFFIC_FEATURES_SQL
from kinetrace.plans.training_sets import traffic_training_sets
from tests import brute_force
from tests.brute_force import Vectors


def reference_predictions(
    buckets: pd.DataFrame, feature_names, data_dir: str
) -> pd.DataFrame:
    """Score the output of ``reference_vectors`` with the reference quadratic discriminant."""
    return reference_vectors(buckets, feature_names, data_dir).score(
        brute_force.quadratic_discriminant
    )


def reference_vectors(buckets: pd.DataFrame, feature_names, data_dir: str) -> Vectors:
    """Clean, label and split wide-format bucket features with pandas."""

    def encode_or_scale(column):
        if column.nunique() < 2:
            return pd.Series(0.0, column.index)
        if column.dtype == object:
            return column.fillna("nan").rank(method="dense") - 1
        return (column - column.min()) / (column.max() - column.min())

    buckets = buckets.sort_values(["recording_id", "bucket_no"])
    selected_features = [
        name
        for name in feature_names
        if buckets[buckets.game == "slow"][name].nunique() > 1
    ]
    cleaned_pdf = pd.concat(
        rows[selected_features].apply(encode_or_scale)
        for _, rows in buckets.groupby("game")
    )
    participants = sorted(pd.read_parquet(f"{data_dir}/participants.parquet").subject)
    rows = buckets[buckets.subject.isin(participants)]
    split = np.select(
        [rows.game == "fast", rows.minute_no <= 8], ["fast", "train"], "test"
    )
    rows = rows.assign(
        split=split,
        label=rows.subject.map(participants.index),
        feature_count=len(selected_features),
    )
    return Vectors(rows, cleaned_pdf.loc[rows.index].fillna(0).to_numpy())


def assert_same_predictions(actual, expected: pd.DataFrame) -> None:
    actual = actual.toPandas().sort_values(["recording_id", "bucket_no"])
    exact_match_columns = actual.columns.drop("p_label")
    assert (
        actual[exact_match_columns].to_numpy().tolist()
        == expected[exact_match_columns].to_numpy().tolist()
    )
    np.testing.assert_allclose(actual.p_label, expected.p_label, rtol=1e-6)


def test_train_command_accepts_cleaned_csvs_and_stored_vectors(
    spark, study, traffic_set, traffic_vectors, tmp_path
):
    rows = traffic_vectors.rows
    cleaned_pdf = pd.DataFrame(traffic_vectors.x, columns=traffic_set.feature_names)
    cleaned_pdf = cleaned_pdf.assign(ID=rows.label, time_interval=rows.minute_no)
    cleaned_pdf[rows.split != "fast"].to_csv(tmp_path / "slow.csv")
    cleaned_pdf[rows.split == "fast"].iloc[::-1, ::-1].to_csv(
        tmp_path / "fast.csv", index=False
    )
    traffic_training_sets(spark, study, f"{tmp_path}/stored")
    expected = traffic_vectors.score(brute_force.quadratic_discriminant)

    sources = ["--cleaned", f"{tmp_path}/slow.csv", f"{tmp_path}/fast.csv"], [
        "--vectors",
        f"{tmp_path}/stored",
    ]
    for version, source_args in zip(("v00001", "v00002"), sources):
        main(
            [
                "train",
                f"{tmp_path}/out",
                *source_args,
                "--models",
                "quadratic_discriminant",
            ]
        )
        scores = (
            pd.read_parquet(tmp_path / "out" / version / "scores")
            .set_index("split")
            .accuracy
        )
        assert scores.to_dict() == {
            split: brute_force.accuracy(expected, split)
            for split in ("train", "test", "fast")
        }
        model_path = f"{tmp_path}/out/{version}/models/quadratic_discriminant"
        assert (
            load_model(spark, model_path).means.shape[1]
            == len(read_feature_names(spark, model_path))
            == cleaned_pdf.shape[1] - 2
        )
