"""Generate a small study with easily separable participants and every known data quality issue.

All participants, paths and corrupted files are synthetic.
"""

from datetime import UTC, datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from kinetrace.study import GAMES, MOVEMENT, POSE_COLUMNS, TRAFFIC, Modality

NAN, INF = float("nan"), float("inf")
START = datetime(2025, 1, 1, tzinfo=UTC)

# The second participant never plays, so the labels are non-contiguous.
PARTICIPANTS = [f"group7_order1_user{number}" for number in (2, 11, 10, 3, 1, 4, 5, 6)]
PLAYERS = [PARTICIPANTS[0], *PARTICIPANTS[2:]]
RECORDED_PLAYERS = PLAYERS[:3]
PILOT = "group9_order9_user9"

_ARROW_TYPES = {
    "double": pa.float64(),
    "bigint": pa.int64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
}


def write_edge_case_study(output_dir: Path) -> None:
    """Write all seven tables to ``output_dir`` as Parquet files."""
    rng = np.random.default_rng(7)
    sessions = [
        f"lab a/{subject}/take1_{game}"
        for subject in RECORDED_PLAYERS
        for game in GAMES
    ]
    sessions += [
        f"lab\\{PILOT}\\take1_slow",
        "ünnamed/take1_fast",
        f"breakfast/{PLAYERS[0]}/take2_slow",
    ]
    sessions += [f"lab a/{PLAYERS[0]}/one_row_slow", f"lab a/{PLAYERS[1]}/no_rows_fast"]
    paths = [
        f"{session}_{modality}.csv"
        for session in sessions
        for modality in ("movement", "traffic")
    ]
    paths += [
        "notes.txt",
        "a_movement.csv/slow_traffic.csv",
        "SLOW_movement.csv",
        "alone_slow_movement.csv.bak",
    ]

    movement_rows, traffic_rows = [], []
    for i in range(len(sessions) - 1):
        sample_count = 1 if "one_row" in sessions[i] else 260 if i < 6 else 40
        movement_rows += _generate_recording(rng, MOVEMENT, 2 * i, i // 2, sample_count)
        traffic_rows += _generate_recording(
            rng, TRAFFIC, 2 * i + 1, i // 2, sample_count
        )

    tables = {
        "participants": pa.table(
            {"subject": PARTICIPANTS, "enrolled_at": [None] + [START] * 7}
        ),
        "corpus_files": pa.table(
            {
                "file_id": range(len(paths)),
                "file_path": paths,
                "modified_at": [START] * len(paths),
            }
        ),
        "movement_samples": _build_sample_table(rng, MOVEMENT, movement_rows),
        "traffic_packets": _build_sample_table(rng, TRAFFIC, traffic_rows),
        "uploads": _generate_uploads(rng),
        "movement_stats": _generate_stats(
            rng, ["head_pos_y", "head_pos_y_vel", "left_pos_x"], "touch_button"
        ),
        "traffic_stats": _generate_stats(rng, ["size", "size_rate"], "direction"),
    }
    for name, table in tables.items():
        pq.write_table(table, output_dir / f"{name}.parquet", row_group_size=500)


def _random_choice(rng: np.random.Generator, options: list):
    return options[rng.integers(len(options))]


def _maybe_corrupt(
    rng: np.random.Generator, value: float, probability: float = 0.03
) -> float | None:
    return (
        _random_choice(rng, [None, NAN, INF])
        if rng.random() < probability
        else round(float(value), 4)
    )


def _generate_pose(rng: np.random.Generator, subject_index: int) -> dict[str, float]:
    baseline = np.random.default_rng(subject_index).normal(size=len(POSE_COLUMNS))
    scales = [15 if "orient" in name else 0.2 for name in POSE_COLUMNS]
    return dict(
        zip(
            POSE_COLUMNS,
            (baseline + rng.normal(scale=0.3, size=len(baseline))) * scales,
        )
    )


def _generate_recording(
    rng: np.random.Generator,
    modality: Modality,
    recording_id: int,
    subject_index: int,
    sample_count: int,
) -> list[dict]:
    times: list = sorted(np.round(rng.uniform(0, 640, sample_count), 2))
    if sample_count > 1:
        times = [
            -12.5,
            -10.0,
            -0.5,
            0.0,
            *times[:9],
            10.0,
            10.0,
            None,
            NAN,
            INF,
            *times[9:],
            600.0,
            1e18,
        ]
    if recording_id < 2:
        # Add a burst of samples in one bucket, then repeated timestamps to simulate a stalled clock.
        times += [*np.round(rng.uniform(200, 210, 70), 4), *[333.0] * 60]
    rows = []
    for row_index, time in enumerate(times):
        delay = timedelta(hours=3) if rng.random() < 0.05 else timedelta()
        logged_at = START + timedelta(seconds=row_index) + delay
        row = {
            "recording_id": recording_id,
            "seq": 2 * row_index,
            "time_s": time,
            "logged_at": logged_at,
        }
        if modality == MOVEMENT:
            row |= {
                name: _maybe_corrupt(rng, value)
                for name, value in _generate_pose(rng, subject_index).items()
            }
            row |= {
                name: None
                for name in POSE_COLUMNS
                if name.startswith("left") and 60 <= row_index < 110
            }
            row |= {
                "trigger_pull": _maybe_corrupt(rng, rng.random()),
                "sensor_level": 1.0,
                "remote_buttons": 0,
                "touch_button": _random_choice(
                    rng, ["A", "a", "Grip/Trigger", "grip trigger", "Menü", "", None]
                ),
                "headset_worn": _random_choice(rng, [True, True, False, None]),
            }
        else:
            row |= {
                "size": (
                    None
                    if rng.random() < 0.03
                    else int(300 * subject_index + rng.integers(60, 200))
                ),
                "direction": _random_choice(
                    rng, [*["UL", "DL"] * 6, "ul", "DL ", "UL/DL", None]
                ),
                "protocol": _random_choice(
                    rng,
                    [
                        "UDP",
                        "UDP",
                        "TLSv1.3",
                        "TCP/IP Data",
                        "tcp ip data",
                        "É`cho",
                        "",
                        None,
                    ],
                ),
            }
        rows += [row] * (
            60
            if (recording_id < 4 and row_index == 30)
            else 2 if rng.random() < 0.03 else 1
        )
    return rows


def _build_sample_table(
    rng: np.random.Generator, modality: Modality, rows: list[dict]
) -> pa.Table:
    measurement_fields = [
        (name, _ARROW_TYPES[dtype]) for name, dtype in modality.columns.items()
    ]
    fields = [
        ("recording_id", pa.int64()),
        ("seq", pa.int64()),
        *measurement_fields,
        ("logged_at", pa.timestamp("us", "UTC")),
    ]
    return pa.Table.from_pylist(rows, pa.schema(fields)).take(
        rng.permutation(len(rows))
    )


def _generate_movement_csv(
    rng: np.random.Generator, row_count: int, extra_header: str, extra_cells: list[str]
) -> str:
    header = ",".join(reversed(POSE_COLUMNS)) + ", time_s " + extra_header
    body = [
        ",".join(f"{value:.3f}" for value in reversed(_generate_pose(rng, 0).values()))
        + f",{i * 0.7 + rng.random() / 2:.2f}"
        + extra_cells[i % len(extra_cells)]
        for i in range(row_count)
    ]
    return "\n".join([header, *body[:3], header, body[0][:20], *body[3:]])


def _generate_uploads(rng: np.random.Generator) -> pa.Table:
    subject_dir = f"van 2/{PLAYERS[0]}"
    header = "time_s,size,direction"
    numeric_edge_cases = "12.,+7,UL\n.5,0,DL\n1e-3,-4,\n1d,1,UL\n1e999,1,UL\nInfinity,1,UL\n3,1.0,UL\n4,9223372036854775808,UL"
    long_capture = "".join(
        f"\n{i * i % 97 / 7:.3f},{60 + i},DL,{-i % 7},True" for i in range(80)
    )
    extra_cells = [",A,True,1", ",a,False,2.5", ",B,true,3", ",,NaN,"]
    versions = [
        (
            f"{subject_dir}/a_slow_traffic.csv",
            5,
            f"\ufeff{header},protocol\r\n0,100,UL,UDP\r\n\r\n.5, 200 ,DL,\r\n \r\n",
        ),
        (
            f"{subject_dir}/b_fast_traffic.csv",
            1,
            f"{header}\n1,1,UL\n25,2,UL\n700,3,UL",
        ),
        (f"{subject_dir}/c_fast_traffic.csv", 1, f"{header}\n1,1,UL"),
        (
            f"{subject_dir}/d_slow_movement.csv",
            1,
            _generate_movement_csv(rng, 60, "", [""]),
        ),
        (
            f"{subject_dir}/e+%_slow_traffic.csv",
            1,
            f"{header}\n{numeric_edge_cases}\nNaN,1,UL\n,1,UL\n5,1\n5,1,UL,9\n{header}",
        ),
        (
            f"{subject_dir}/f_slow_traffic.csv.bak",
            1,
            "direction,Scene,size,time_s,seq\rUL,Level 1,5,2,7\rDL,level/1,6,1,8",
        ),
        (
            f"{subject_dir}/g_slow_traffic.csv",
            1,
            f"{header},scene,unused\n1,1,UL,4,\n2,2,UL,x,\n3,oops,UL,y,NaN",
        ),
        (
            f"{subject_dir}/h_fast_traffic.csv",
            1,
            f"{header},signal.dbm,retry{long_capture}",
        ),
        (
            "ö/i_fast_movement.csv",
            1,
            _generate_movement_csv(
                rng, 30, ",touch_button,headset_worn,size", extra_cells
            ),
        ),
        (f"{subject_dir}/j_slow_traffic.csv", 1, None),
        (f"{subject_dir}/k_slow_traffic.csv", 1, header),
        (f"{subject_dir}/l_slow_traffic.csv", 1, f"{header},size\n1,1,UL,1"),
        (f"{subject_dir}/m_slow_movement.csv", 1, f"{header}\n1,1,UL"),
        (f"{subject_dir}/n_traffic.csv", 1, f"{header}\n1,1,UL"),
        (f"{subject_dir}/notes.txt", 1, "strap loose"),
        (f"{subject_dir}/a_slow_traffic.csv", 2, f"{header}\n99,1,UL"),
        (f"{subject_dir}/b_fast_traffic.csv", 1, f"{header}\n2,5,DL"),
        (f"{subject_dir}/c_fast_traffic.csv", 9, ""),
    ]
    paths, hours, texts = zip(*versions)
    return pa.table(
        {
            "upload_id": range(100, 100 + len(versions)),
            "file_path": paths,
            "uploaded_at": [START + timedelta(hours=hour) for hour in hours],
            "csv_text": texts,
        }
    )


def _generate_stats(
    rng: np.random.Generator, channels: list[str], category: str
) -> pa.Table:
    invalid_paths = [
        None,
        "./too/short",
        f"./store/raw/a/{PILOT}",
        f"./store/raw/a/{PLAYERS[0]} ",
    ]
    rows = []
    for subject_index, path in enumerate(
        [*(f"./store/raw/a/{subject}" for subject in PLAYERS), *invalid_paths]
    ):
        names = [
            f"{channel}_{statistic}"
            for channel in channels
            for statistic in ("mean", "p50", "max")
        ]
        baseline = np.random.default_rng(subject_index).normal(size=len(names))
        for game in GAMES:
            buckets = range(33) if subject_index < len(PLAYERS) else range(2)
            # The last player only has data after the training window.
            for bucket in (
                buckets[24:] if subject_index == len(PLAYERS) - 1 else buckets
            ):
                values = (
                    baseline
                    + rng.normal(scale=0.6, size=len(names))
                    + 0.2 * (game == "fast")
                )
                rows.append(
                    {"game": game, "id_path": path, "time_interval": bucket // 3 + 1}
                    | {
                        name: _maybe_corrupt(rng, value, 0.01)
                        for name, value in zip(names, values)
                    }
                    | {
                        "level_mean": _random_choice(rng, [5.0, None]),
                        "level_std": _random_choice(rng, [0.0, -0.0]),
                        "level_skew": NAN,
                        "tremor_std": (
                            round(rng.random(), 2) if game == "slow" else None
                        ),
                        "reach_std": round(rng.random(), 2) if game == "fast" else 1.0,
                        f"{category}_mode": _random_choice(
                            rng, ["A", "A", "a", "Menü", "nan", None]
                        ),
                        f"{category}_count_a": _random_choice(
                            rng, [None, 1, 2, 3 + subject_index]
                        ),
                    }
                )
    rows += [rows[5]] * 8 + [rows[0] | {"game": "warm-up"}]
    table = pa.Table.from_pylist(rows).take(rng.permutation(len(rows)))
    table = table.set_column(
        2, "time_interval", table["time_interval"].cast(pa.int32())
    )
    return table.add_column(0, "row_id", [pa.array(range(10**10, 10**10 + len(rows)))])
