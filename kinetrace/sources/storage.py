"""Utilities for directories and tables on storage shared by all executors.

Files from earlier runs are never overwritten or deleted. Output that is replaced on rerun or reused
on restart is stored in numbered versions, and readers use the latest complete one. Tables read by
external tools are published at fixed paths instead.
"""

import hashlib
import re
import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from kinetrace.functions.sql_text import quoted

Result = TypeVar("Result")

_WIDE_COLUMNS = 100
_VERSION_PATTERN = re.compile(r"v\d{5}")
_COMPLETE_MARKER = "_COMPLETE"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="kinetrace-"))
    return sc.getCheckpointDir()


def resolve_output_dir(
    spark: SparkSession, name: str, chosen: str | None = None
) -> str:
    """Return ``chosen`` if set, otherwise a unique path for ``name`` under the checkpoint directory."""
    if chosen:
        return str(chosen).rstrip("/")
    return (
        f"{get_checkpoint_dir(spark).rstrip('/')}/kinetrace/{name}-{uuid.uuid4().hex}"
    )


def write_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``rows`` to a new Parquet table at ``path`` and return a DataFrame backed by the written files."""
    spark, writer = rows.sparkSession, rows.write
    if (
        len(rows.columns) > _WIDE_COLUMNS
        or "array<double>" in dict(rows.dtypes).values()
    ):
        # Derived numeric values rarely repeat, and attempting dictionary encoding dominates the write time.
        writer = writer.option("parquet.enable.dictionary", "false")
    writer.partitionBy(*partition_by).parquet(path)
    if partition_by and all(
        name.startswith(("_", ".")) for name in list_dir(spark, path)
    ):
        # An empty DataFrame writes no partitions, so later readers could not infer the schema.
        rows.limit(0).write.mode("append").parquet(path)
    stored_df = spark.read.schema(rows.schema).parquet(path)
    return (
        stored_df
        if stored_df.columns == rows.columns
        else stored_df.selectExpr(*map(quoted, rows.columns))
    )


def materialise(
    rows: DataFrame, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Truncate the lineage of ``rows`` by writing a new table under the checkpoint directory.

    Unlike a cache, the table survives executor loss, and downstream steps read only what they need.
    """
    return write_table(rows, resolve_output_dir(rows.sparkSession, name), partition_by)


@contextmanager
def scratch_tables(
    spark: SparkSession, name: str
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that materialises DataFrames in a temporary directory, which is deleted on exit."""
    temp_dir = resolve_output_dir(spark, name)
    try:
        yield lambda rows: write_table(rows, f"{temp_dir}/{uuid.uuid4().hex}")
    finally:
        fs, path = resolve_hadoop_path(spark, temp_dir)
        fs.delete(path, True)


@contextmanager
def fixed_paths(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield a staging directory. On success, each staged table replaces the table of the same name in ``folder``.

    Readers need no version lookup and never see rows from two runs in one table. Replaced tables
    are archived under ``_replaced``.
    """
    run_id = f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex}"
    staging_dir = f"{folder}/_staging/{run_id}"
    archive_dir = f"{folder}/_replaced/{run_id}"
    yield staging_dir
    existing_names = list_dir(spark, folder)
    for name in list_dir(spark, staging_dir):
        if name in existing_names:
            make_dir(spark, archive_dir)
            move(spark, f"{folder}/{name}", f"{archive_dir}/{name}")
        move(spark, f"{staging_dir}/{name}", f"{folder}/{name}")
    fs, staging_path = resolve_hadoop_path(spark, staging_dir)
    fs.delete(staging_path, False)


@contextmanager
def new_output(
    spark: SparkSession, name: str, chosen: str | None = None
) -> Iterator[str]:
    """Yield the path of a new output version. On success, mark it complete so it supersedes earlier versions."""
    output_dir = resolve_output_dir(spark, name, chosen)
    latest_version = max(_versions(spark, output_dir), default="v0")
    version_dir = f"{output_dir}/v{int(latest_version[1:]) + 1:05d}"
    yield version_dir
    touch(spark, f"{version_dir}/{_COMPLETE_MARKER}")


def publish_version(
    spark: SparkSession, folder: str, write_fn: Callable[[str], Result]
) -> Result:
    """Write and publish a new version of ``folder`` with ``write_fn``, returning its result."""
    with new_output(spark, "output", folder) as version_dir:
        return write_fn(version_dir)


def get_current_version_path(
    spark: SparkSession, folder: str, holding: str = _COMPLETE_MARKER
) -> str | None:
    """Return the path of the latest complete version of ``folder``, or None if there is none.

    If several jobs share the directory, set ``holding`` to a table that the version must contain.
    """
    newest_first = (
        f"{folder}/{name}" for name in sorted(_versions(spark, folder), reverse=True)
    )
    return next(
        (
            path
            for path in newest_first
            if {_COMPLETE_MARKER, holding} <= {*list_dir(spark, path)}
        ),
        None,
    )


def publish_if_changed(
    spark: SparkSession,
    folder: str,
    write_fn: Callable[[str], object],
    cache_key: object = None,
) -> str:
    """Return the current version path of ``folder``, publishing a new version unless ``cache_key`` matches.

    The cache key must consist of plain values covering everything that the output of ``write_fn`` depends on.
    """
    cache_marker = f"_RECIPE-{hashlib.sha256(repr(cache_key).encode()).hexdigest()}"
    version_dir = get_current_version_path(spark, folder)
    if version_dir is None or cache_marker not in list_dir(spark, version_dir):
        with new_output(spark, "output", folder) as version_dir:
            write_fn(version_dir)
            touch(spark, f"{version_dir}/{cache_marker}")
    return version_dir


def list_dir(spark: SparkSession, folder: str) -> list[str]:
    """Return the entry names in ``folder``, or an empty list if it does not exist."""
    fs, path = resolve_hadoop_path(spark, folder)
    if not fs.exists(path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(path)]


def write_atomically(rows: DataFrame, path: str, staging_dir: str) -> None:
    """Write a new table so that all its files appear atomically, as streaming file sources require."""
    staging_path = f"{staging_dir}/{uuid.uuid4().hex}"
    rows.write.parquet(staging_path)
    move(rows.sparkSession, staging_path, path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory within the same file system."""
    fs, path = resolve_hadoop_path(spark, source)
    if not fs.rename(path, resolve_hadoop_path(spark, target)[1]):
        raise OSError(f"Could not put {source} in place as {target}")


def copy_file(spark: SparkSession, source: str, target: str) -> None:
    """Copy a file to a new path, which may be on another file system."""
    file_util = spark._jvm.org.apache.hadoop.fs.FileUtil
    hadoop_conf = spark._jsc.hadoopConfiguration()
    file_util.copy(
        *resolve_hadoop_path(spark, source),
        *resolve_hadoop_path(spark, target),
        False,
        False,
        hadoop_conf,
    )


def make_dir(spark: SparkSession, folder: str) -> None:
    """Create ``folder`` if it does not exist."""
    fs, path = resolve_hadoop_path(spark, folder)
    fs.mkdirs(path)


def touch(spark: SparkSession, file_path: str) -> None:
    """Create an empty marker file."""
    fs, path = resolve_hadoop_path(spark, file_path)
    fs.create(path).close()


def get_qualified_uri(spark: SparkSession, folder: str) -> str:
    """Return ``folder`` as an escaped, fully qualified URI with the scheme and host that Spark would use."""
    fs, path = resolve_hadoop_path(spark, folder)
    return fs.makeQualified(path).toUri().toASCIIString()


def resolve_hadoop_path(spark: SparkSession, location: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``location``."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def _versions(spark: SparkSession, folder: str) -> list[str]:
    return [
        name for name in list_dir(spark, folder) if _VERSION_PATTERN.fullmatch(name)
    ]
