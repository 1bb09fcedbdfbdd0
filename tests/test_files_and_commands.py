"""Tests for job output files, directory tree input and the CLI."""

import gzip
from pathlib import Path

import pandas as pd
import pytest

from kinetrace.cli import main
from kinetrace.jobs import JOBS
from kinetrace.plans import cleaning, features, training_sets
from kinetrace.plans.features_sql import TRAFFIC_FEATURES_SQL
from tests.support import assert_same_rows, collect_sorted_rows, run_sql


def read_csv_table(table_dir: Path) -> pd.DataFrame:
    return pd.concat(map(pd.read_csv, table_dir.glob("*.csv")), ignore_index=True)


def write_file(path: Path, text: str) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(text.encode())


@pytest.fixture(scope="module")
def tree(study, tmp_path_factory) -> str:
    """Write the latest uploads as files under a root whose name contains "fast" but must not be parsed as a game."""
    root = tmp_path_factory.mktemp("breakfast club")
    for upload in (
        pd.read_parquet(f"{study}/uploads.parquet")
        .sort_values(["uploaded_at", "upload_id"])
        .itertuples()
    ):
        write_file(root / upload.file_path, upload.csv_text or "")
    return str(root)


def test_wide_tables_have_count_column_per_observed_category(spark, study, tmp_path):
    features.build_traffic_features(spark, study, str(tmp_path), horizon_minutes=2)
    slow_df = pd.read_parquet(tmp_path / "v00001" / "traffic_features" / "game=slow")
    protocol_columns = {
        f"protocol_count_{slug}"
        for slug in ("", "udp", "tlsv1.3", "tcp_ip_data", "é`cho")
    }
    assert set(slow_df.filter(like="protocol_count_").columns) == protocol_columns
    assert set(slow_df.minute_no) == {1, 2}

    counts_df = features.bucket_category_counts(spark, study, str(tmp_path)).where(
        "column_name = 'protocol'"
    )
    wide_df = pd.read_parquet(tmp_path / "v00002" / "traffic_counts_wide")[
        list(protocol_columns)
    ]
    assert wide_df.to_numpy().sum() == counts_df.toPandas().occurrences.sum()


def test_high_cardinality_category_counts_use_map_column(
    spark, study, tmp_path, monkeypatch
):
    monkeypatch.setattr("kinetrace.operators.summaries.MAX_COUNT_COLUMNS", 2)
    assert_same_rows(
        features.build_traffic_features(spark, study, str(tmp_path)),
        run_sql(TRAFFIC_FEATURES_SQL, study),
    )
    stored_df = spark.read.parquet(f"{tmp_path}/v00001/traffic_features")
    assert collect_sorted_rows(
        stored_df.selectExpr("explode(map_keys(direction_counts))").distinct()
    ) == [("dl_",), ("ul_dl",)]


def test_cleaning_writes_aligned_tables_reports_and_quarantined_rows(
    spark, study, tmp_path
):
    cleaning.clean_traffic_stats(spark, study, str(tmp_path))
    output_dir = tmp_path / "v00001"
    slow_df, fast_df = (
        pd.read_parquet(output_dir / "cleaned" / f"game={game}")
        for game in ("slow", "fast")
    )
    assert list(slow_df.columns) == list(fast_df.columns) == sorted(slow_df.columns)
    assert set(fast_df.tremor_std) == {0} and "reach_std" not in fast_df
    assert set(pd.read_parquet(output_dir / "quarantine").status) == {
        "no_path",
        "short_path",
        "unknown_subject",
    }
    constants_df = pd.read_parquet(output_dir / "constant_columns").query(
        "game == 'slow'"
    )
    assert set(constants_df.column_name) == {"level_mean", "level_std", "reach_std"}
    assert set(
        pd.read_parquet(output_dir / "incomplete_columns")
        .query("place == 1")
        .column_name
    ) == {"level_skew"}
    assert (
        pd.read_parquet(output_dir / "shapes").feature_count.tolist() == [13, 9, 9] * 2
    )


def test_writes_feature_names_and_vectors_partitioned_by_split(
    spark, study, traffic_set, tmp_path
):
    training_sets.traffic_training_sets(spark, study, str(tmp_path))
    assert len(list(tmp_path.glob("v00001/vectors/split=*"))) == 4
    assert (
        pd.read_parquet(tmp_path / "v00001" / "feature_names").feature.tolist()
        == traffic_set.feature_names
    )


@pytest.mark.usefixtures("spark")
def test_preprocess_cleans_legacy_csv_files_and_supports_reruns(tmp_path):
    slow_csv = ", a_25% ,b,way,flat,ID_,time_interval_\n0,10,1,UL,7,y,1\n1,20,2,DL,7,x,1\n2,inf,3,,7,y,1\n3,50,5,UL,7,y,1"
    write_file(tmp_path / "slow.csv", slow_csv)
    write_file(tmp_path / "fast.csv", "b,c,ID,time_interval\n4,1,x,1\n8,2,x,2")
    file_stems = {"mov_slow": "slow", "mov_fast": "fast", "lone_fast": "fast"}
    main(["preprocess", str(tmp_path), f"mov_slow={tmp_path}/fast.csv"])
    main(
        [
            "preprocess",
            str(tmp_path),
            *(f"{name}={tmp_path}/{stem}.csv" for name, stem in file_stems.items()),
        ]
    )

    def read_cleaned_columns(name):
        return list(
            read_csv_table(tmp_path / f"{name}_cleaned.csv")
            .fillna(-1)
            .to_dict("list")
            .items()
        )

    assert read_cleaned_columns("mov_slow") == [
        ("a_p25", [0, 0.25, -1, 1]),
        ("b", [0, 0.25, 0.5, 1]),
        ("id_code", [1, 0, 1, 1]),
        ("minute_no", [1, 1, 1, 1]),
        ("way", [1, 0, 2, 1]),
    ]
    fast_keys = [("id_code", [0, 0]), ("minute_no", [1, 2])]
    assert read_cleaned_columns("mov_fast") == [
        ("a_p25", [0, 0]),
        ("b", [0, 1]),
        *fast_keys,
        ("way", [0, 0]),
    ]
    assert read_cleaned_columns("lone_fast") == [
        ("b", [0, 1]),
        ("c", [0, 1]),
        *fast_keys,
    ]


def test_jobs_command_lists_every_job_with_description(capsys):
    main(["jobs"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == JOBS.keys()
