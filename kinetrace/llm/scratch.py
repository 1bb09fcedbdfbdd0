"""Temporary tables in shared storage, which survive executor loss and are deleted after use."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from kinetrace.session import changed_settings
from kinetrace.sources.storage import (
    resolve_hadoop_path,
    resolve_output_dir,
    write_table,
)

_Table = tuple[SparkSession, str]
_stored_paths: ContextVar[list[_Table]] = ContextVar("stored_paths")


def materialise(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new directory and immediately clean up its shuffle files."""
    path = resolve_output_dir(df.sparkSession, name)
    with changed_settings(
        df.sparkSession,
        {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"},
    ):
        materialised_df = write_table(df, path)
    _stored_paths.get([]).append((df.sparkSession, path))
    return materialised_df


@contextmanager
def temporary_tables() -> Iterator[list[_Table]]:
    """Yield a list tracking the tables materialised in this context, and delete only those on exit or error."""
    tables: list[_Table] = []
    reset_token = _stored_paths.set(tables)
    try:
        yield tables
    finally:
        _stored_paths.reset(reset_token)
        for table in tables:
            fs, path = resolve_hadoop_path(*table)
            fs.delete(path, True)


def materialise_and_clean_up(build: Callable[[], DataFrame], name: str) -> DataFrame:
    """Materialise the result of ``build`` and delete the intermediate tables it created."""
    with temporary_tables() as tables:
        materialised_df = materialise(build(), name)
        result_table = tables.pop()
    _stored_paths.get([]).append(result_table)
    return materialised_df
