"""Tests for row-level column expressions."""

import pytest
from pyspark.sql.functions import col, expr

from kinetrace.functions import cells, paths, sql_text
from kinetrace.functions.buckets import STUDY_BUCKETS, TimeBuckets
from kinetrace.functions.statistics import rounded_percent
from kinetrace.operators.frames import local_table
from kinetrace.sources.feature_files import tidy_name


def evaluate(spark, data_type, values, *columns):
    rows = local_table(spark, zip(values), f"x {data_type}").select(*columns).collect()
    return [row[0] if len(columns) == 1 else tuple(row) for row in rows]


def test_parses_modality_game_subject_and_status_from_path(spark):
    expected = {
        "a\\group1_order2_user10\\t_slow_movement.csv": (
            "movement",
            "slow",
            "group1_order2_user10",
            "accepted",
        ),
        "breakfast/t_traffic.csv.bak": ("traffic", "fast", None, "accepted"),
        "breakfast/t_slow_traffic.csv": ("traffic", None, None, "ambiguous"),
        "x_movement.csv/slow_traffic.csv": (None, "slow", None, "ambiguous"),
        "t_SLOW_movement.csv": ("movement", None, None, "no_game"),
        "slow/t_MOVEMENT.CSV": (None, "slow", None, "ignored"),
    }
    columns = [
        *paths.extract_path_fields(col("x")).values(),
        paths.classify_path(col("x")),
    ]
    assert evaluate(spark, "string", expected, *columns) == list(expected.values())


def test_subject_segment_index_includes_empty_segments(spark):
    actual = evaluate(
        spark,
        "string",
        ["////me/more", "a/b/c/d", None],
        paths.extract_subject_segment(col("x")),
    )
    assert actual == ["me", None, None]


def test_buckets_truncate_toward_zero_and_clamp_extreme_times(spark):
    times = [-1e300, -10, -9.99, 9.99, 10, 59.9, 60, 599.99, 600, 1e300]
    assert evaluate(spark, "double", times, STUDY_BUCKETS.number("x")) == [
        -1,
        -1,
        0,
        0,
        1,
        5,
        6,
        59,
        60,
        60,
    ]
    assert evaluate(spark, "int", [0, 5, 6, 59], STUDY_BUCKETS.minute("x")) == [
        1,
        1,
        2,
        10,
    ]
    with pytest.raises(ValueError):
        TimeBuckets(horizon_minutes=0)


@pytest.mark.parametrize(
    ("kind", "accepted", "refused"),
    [
        (
            "double",
            {"12.": 12, ".5": 0.5, "-1e-3": -0.001},
            ["1d", "Infinity", "1e999", "0x1p3", ".", "1\u2028"],
        ),
        (
            "bigint",
            {"+7": 7, "-9223372036854775808": -(2**63)},
            ["9223372036854775808", "1.0", "٣", "1\t"],
        ),
        ("boolean", {"True": True, "False": False}, ["true", "1", "yes"]),
    ],
)
def test_try_cast_cell_parses_strictly(spark, kind, accepted, refused):
    actual = evaluate(
        spark, "string", [*accepted, *refused], expr(cells.try_cast_cell("x", kind))
    )
    assert actual == [*accepted.values(), *[None] * len(refused)]


def test_slugify_only_normalises_spaces_slashes_and_case(spark):
    actual = evaluate(
        spark, "string", ["TCP/IP Data", "DL ", "Écho", ""], cells.slugify(col("x"))
    )
    assert actual == ["tcp_ip_data", "dl_", "écho", ""]


def test_percentages_round_exact_quotient_half_to_even(spark):
    pairs = [(1, 16), (3, 16), (3, 2000), (1, 3), (62_500_000_001, 10**12)]
    df = local_table(spark, pairs, "part bigint, whole bigint")
    assert [
        row[0] for row in df.select(rounded_percent("part", "whole")).collect()
    ] == [6.2, 18.8, 0.2, 33.3, 6.3]


def test_literals_round_trip_through_sql_parser(spark):
    strings = ["it's", "a\\b", "${spark.app.name}", "", "Menü"]
    numbers = [0.1 + 0.2, -5e-324, 1.7976931348623157e308]
    row = (
        spark.range(1)
        .selectExpr(
            sql_text.sql_string_array(strings),
            sql_text.sql_array(map(sql_text.number, numbers)),
        )
        .first()
    )
    assert tuple(row) == (strings, numbers)


def test_normalises_legacy_column_names():
    names = [" size_mean ", "size_25%", "ID_", " time_interval_", "Unnamed: 0"]
    assert list(map(tidy_name, names)) == [
        "size_mean",
        "size_p25",
        "id_path",
        "time_interval",
        "row_id",
    ]
