"""I/O for wide CSV and Parquet feature tables, including those saved by single-machine tools."""

import re
from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import map_from_entries, struct, to_csv

from kinetrace.functions.sql_text import quoted, text
from kinetrace.session import broadcast_checked

# Maps column names in legacy feature files to their current names. The first three are the names
# given to a saved row index whose header cell is empty.
LEGACY_COLUMN_NAMES = {
    "": "row_id",
    "_c0": "row_id",
    "Unnamed: 0": "row_id",
    "ID": "id_path",
    "ID_": "id_path",
    "time_interval_": "time_interval",
}
LEGACY_QUARTILE_PATTERN = re.compile(r"_(25|50|75)%$")

# Feature table columns that identify a row's source and are not features.
METADATA_COLUMNS = (
    "row_id",
    "recording_id",
    "file_path",
    "id_path",
    "subject",
    "game",
    "bucket_no",
    "minute_no",
    "time_interval",
)

# Data types of the key columns in CSV tables written by this library.
_KEY_TYPES = {
    **dict.fromkeys(("file_path", "game", "subject"), "string"),
    **dict.fromkeys(("bucket_no", "minute_no", "label"), "int"),
}
_MAX_CSV_COLUMNS = 1 << 20

# Above this many sparse columns, planning one expression per column costs more than building CSV lines directly.
_MAX_PLANNED_COLUMNS = 1000

# Use standard CSV quoting and preserve whitespace around values.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def get_feature_path(base_dir: str, modality: str, game: str) -> str:
    """Return the feature table path for a modality and game."""
    return f"{base_dir}/{modality}_{game}_stat.csv"


def get_cleaned_feature_path(base_dir: str, modality: str, game: str) -> str:
    """Return the cleaned feature table path for a modality and game."""
    return f"{base_dir}/{modality}_{game}_stat_cleaned.csv"


def read_native_csv_table(
    spark: SparkSession, paths: Sequence[str], has_string_modes: bool = True
) -> DataFrame:
    """Read CSV tables written by this library that share the same header.

    The schema is derived from the column names, so a mode such as 1 stays a string.
    """
    reader = spark.read.options(**_CSV_OPTIONS, maxColumns=_MAX_CSV_COLUMNS)
    columns = reader.csv(paths[0]).columns
    mode_columns = [
        name for name in columns if has_string_modes and name.endswith("_mode")
    ]
    # A count column can also end in "mode" if its category value does.
    count_prefixes = tuple(
        f"{name.removesuffix('mode')}count_" for name in mode_columns
    )
    column_types = _KEY_TYPES | {
        name: "string" for name in mode_columns if not name.startswith(count_prefixes)
    }
    schema = ", ".join(
        f"{quoted(name)} {column_types.get(name, 'double')}" for name in columns
    )
    return reader.schema(schema).csv(list(paths))


def tidy_name(name: str) -> str:
    """Normalise a column name by trimming whitespace and replacing legacy spellings."""
    trimmed = name.strip()
    return LEGACY_COLUMN_NAMES.get(
        trimmed, LEGACY_QUARTILE_PATTERN.sub(r"_p\1", trimmed)
    )


def read_feature_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a feature table with normalised column names, as CSV if ``path`` ends in ``.csv``, else as Parquet."""
    if path.rstrip("/").endswith(".csv"):
        reader = spark.read.options(
            **_CSV_OPTIONS, positiveInf="inf", negativeInf="-inf"
        )
        df = reader.csv(path, inferSchema=True)
    else:
        df = spark.read.parquet(path)
    normalised_columns = [tidy_name(name) for name in df.columns]
    return df if normalised_columns == df.columns else df.toDF(*normalised_columns)


def write_csv_table(
    df: DataFrame, path: str, sparse_columns: Mapping[str, str | None] | None = None
) -> None:
    """Write ``df`` to a new directory of CSV files, each with a header.

    ``sparse_columns`` maps any number of additional columns to their defaults. If set, the ``cells`` array
    holds the sparse column index (``place``) and value (``text``) of each one that a row populates.
    """
    options = _CSV_OPTIONS
    if sparse_columns and len(sparse_columns) <= _MAX_PLANNED_COLUMNS:
        df = df.withColumn("cells", map_from_entries("cells")).selectExpr(
            "* EXCEPT (cells)",
            *(
                f"coalesce(cells[{index}], {'NULL' if default is None else text(default)}) AS {quoted(name)}"
                for index, (name, default) in enumerate(sparse_columns.items())
            ),
        )
    elif sparse_columns:
        # A single column holds the serialised lines and its name is the header, so the writer must not quote it.
        df = _to_csv_lines(df, sparse_columns)
        options = {**options, "sep": "\x1e", "quote": "", "escapeQuotes": False}
    df.write.options(**options).csv(path)


def _to_csv_lines(df: DataFrame, sparse_columns: Mapping[str, str | None]) -> DataFrame:
    dense_columns = df.drop("cells").columns
    get_defaults = broadcast_checked(
        df.sparkSession,
        list(map(_escape_csv_field, sparse_columns.values())),
        "A line's defaults",
    )

    def format_sparse_fields(entries: pa.ListScalar) -> str:
        fields = get_defaults().copy()
        for entry in entries.as_py() or ():
            fields[entry["place"]] = _escape_csv_field(entry["text"])
        return ",".join(fields)

    def serialise_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for dense_csv, entries in zip(batch["start"], batch["cells"]):
                yield pa.record_batch(
                    {"line": [f"{dense_csv},{format_sparse_fields(entries)}"]}
                )

    dense_csv = to_csv(struct(*map(quoted, dense_columns)), _CSV_OPTIONS).alias("start")
    header = ",".join(map(_escape_csv_field, [*dense_columns, *sparse_columns]))
    return (
        df.select(dense_csv, "cells")
        .mapInArrow(serialise_batches, "line string")
        .toDF(header)
    )


def _escape_csv_field(value: str | None) -> str:
    return (
        '"' + value.replace('"', '""') + '"'
        if value and re.search('[",]', value)
        else value or ""
    )
