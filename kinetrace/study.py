"""Definitions of the study's two games, two modalities and their columns."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field, replace

SLOW, FAST = "slow", "fast"
GAMES = (SLOW, FAST)

DEVICES = ("head", "left", "right")
DEVICE_PAIRS = (("left", "head"), ("right", "head"), ("left", "right"))
AXES = ("x", "y", "z")
POSE_COLUMNS = tuple(
    f"{device}_{component}_{axis}"
    for device in DEVICES
    for component in ("pos", "orient")
    for axis in AXES
)

# The y axis points up, so features whose names contain this marker reveal the wearer's height.
HEIGHT_MARKER = "pos_y"

# Sample table columns that are not measurements: they identify a sample or are added by the jobs.
_METADATA_COLUMNS = (
    "recording_id",
    "file_path",
    "seq",
    "logged_at",
    "bucket_no",
    "gap_s",
    "stands_for",
)
_SUMMARISED_TYPES = (
    "tinyint",
    "smallint",
    "int",
    "bigint",
    "float",
    "double",
    "decimal",
    "string",
    "boolean",
)


@dataclass(frozen=True)
class Modality:
    """Table names and schema for one type of recording.

    Attributes:
        name: Modality name used in paths and results.
        sample_table: Table containing the raw samples.
        stats_table: Table containing the precomputed bucket summaries.
        required: Columns present in every recording, mapped to their SQL types.
        optional: Additional known columns, mapped to their SQL types.
        signals: Columns derived per sample and summarised like measured ones.
    """

    name: str
    sample_table: str
    stats_table: str
    required: Mapping[str, str]
    optional: Mapping[str, str] = field(compare=False)
    signals: tuple[str, ...]

    @property
    def marker(self) -> str:
        """Substring that identifies a path as a recording of this modality."""
        return f"_{self.name}.csv"

    @property
    def columns(self) -> dict[str, str]:
        """All measured columns with their SQL types."""
        return {**self.required, **self.optional}

    @property
    def categories(self) -> list[str]:
        """Categorical columns, summarised by mode and value counts."""
        return [
            name
            for name, dtype in self.columns.items()
            if dtype in ("string", "boolean")
        ]

    @property
    def channels(self) -> list[str]:
        """Columns summarised by numeric statistics."""
        excluded_columns = {"time_s", *self.categories}
        return [
            name
            for name in (*self.columns, *self.signals)
            if name not in excluded_columns
        ]

    def with_columns(self, dtypes: Iterable[tuple[str, str]]) -> "Modality":
        """Return a copy whose optional columns are the extra numeric, string and boolean columns in ``dtypes``."""
        reserved_columns = {*_METADATA_COLUMNS, *self.required, *self.signals}
        supported_columns = {
            name: dtype
            for name, dtype in dtypes
            if dtype.partition("(")[0] in _SUMMARISED_TYPES
        }
        return replace(
            self,
            optional={
                name: dtype
                for name, dtype in supported_columns.items()
                if name not in reserved_columns
            },
        )


MOVEMENT = Modality(
    name="movement",
    sample_table="movement_samples",
    stats_table="movement_stats",
    required=dict.fromkeys(("time_s", *POSE_COLUMNS), "double"),
    optional={
        "trigger_pull": "double",
        "sensor_level": "double",
        "remote_buttons": "bigint",
        "touch_button": "string",
        "headset_worn": "boolean",
    },
    signals=(
        *(f"{column}_vel" for column in POSE_COLUMNS),
        *(f"{column}_acc" for column in POSE_COLUMNS),
        *(f"{device}_speed" for device in DEVICES),
        *(f"dist_{device_a}_{device_b}" for device_a, device_b in DEVICE_PAIRS),
    ),
)

TRAFFIC = Modality(
    name="traffic",
    sample_table="traffic_packets",
    stats_table="traffic_stats",
    required={"time_s": "double", "size": "bigint", "direction": "string"},
    optional={"protocol": "string"},
    signals=("size_cumsum", "size_rate", "packet_count"),
)

MODALITIES = (MOVEMENT, TRAFFIC)

# Downlink and uplink, as they appear in column names.
DIRECTIONS = ("dl", "ul")
