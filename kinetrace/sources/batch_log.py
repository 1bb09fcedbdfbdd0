"""Append-only Parquet tables written in numbered batches that commit atomically.

Plain Parquet has no merge, so a batch appends its inserted and updated rows, and readers take the
latest version of each key. Each batch attempt writes to its own directories, and a marker file in
``_commits`` publishes all of its tables at once. Nothing is overwritten or deleted, so a crash
leaves at most some orphaned files that readers ignore. Only one writer is supported at a time.

Snapshots compact a table's batches so that read cost does not grow with the number of batches.
"""

import uuid
from collections.abc import Callable, Collection, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    desc,
    expr,
    pmod,
    rank,
    shiftright,
    xxhash64,
)
from pyspark.sql.types import StructType

from kinetrace.sources.storage import (
    get_current_version_path,
    list_dir,
    new_output,
    touch,
)

_THROUGH_MARKER_PREFIX = "_THROUGH-"
# Maximum size, in 64-bit words, of the bitmap that flags keys written by more than one batch.
_BITMAP_WORDS = 1 << 18


class BatchLog:
    """Commit log for the tables stored under ``base_dir``."""

    def __init__(self, spark: SparkSession, base_dir: str) -> None:
        self.spark = spark
        self.folder = base_dir
        self.schemas: dict[str, StructType] = {}

    def committed(self) -> dict[int, str]:
        """Return the committed attempt ID for each batch number."""
        markers = (
            name.split("-")
            for name in sorted(list_dir(self.spark, f"{self.folder}/_commits"))
        )
        return {int(batch_no): attempt_id for batch_no, attempt_id in markers}

    def begin(self, batch_no: int) -> "Batch":
        """Start a new attempt for the given batch."""
        return Batch(self, batch_no)

    def apply(self, batch_no: int, write_fn: Callable[["Batch"], object]) -> bool:
        """Write and commit a batch with ``write_fn``, unless already committed. Return whether it ran."""
        if batch_no in self.committed():
            return False
        batch = self.begin(batch_no)
        write_fn(batch)
        batch.commit()
        return True

    def append(self, write_fn: Callable[["Batch"], object]) -> None:
        """Write and commit the next batch with ``write_fn``."""
        self.apply(max(self.committed(), default=-1) + 1, write_fn)

    def read(self, table: str) -> DataFrame:
        """Read all committed rows of ``table``, including their ``batch_no``."""
        return self.read_history(table, self.committed())

    def latest(self, table: str, keys: Sequence[str]) -> DataFrame:
        """Return each key's rows from the latest batch that wrote that key."""
        return _get_latest_records(self.read(table), keys).drop("batch_no")

    def snapshot(self, table: str, keys: Sequence[str] = ()) -> None:
        """Compact all batches so far; none may be pending. If ``keys`` is set, keep only the latest rows per key."""
        committed = self.committed()
        df = self.read_history(table, committed)
        with new_output(
            self.spark, "snapshot", f"{self.folder}/snapshots/{table}"
        ) as snapshot_dir:
            (
                _get_latest_records(df, keys) if keys else df.hint("rebalance")
            ).write.parquet(snapshot_dir)
            touch(
                self.spark, f"{snapshot_dir}/{_THROUGH_MARKER_PREFIX}{max(committed)}"
            )

    def read_history(self, table: str, attempts: dict[int, str]) -> DataFrame:
        """Read the latest snapshot of ``table`` plus the rows from any later batches in ``attempts``."""
        snapshot_dir = get_current_version_path(
            self.spark, f"{self.folder}/snapshots/{table}"
        )
        if snapshot_dir is None:
            return self.read_attempts(table, attempts)
        [marker] = (
            name
            for name in list_dir(self.spark, snapshot_dir)
            if name.startswith(_THROUGH_MARKER_PREFIX)
        )
        newer_attempts = {
            batch_no: attempt_id
            for batch_no, attempt_id in attempts.items()
            if batch_no > int(marker.removeprefix(_THROUGH_MARKER_PREFIX))
        }
        snapshot_df = self.spark.read.parquet(snapshot_dir)
        return (
            snapshot_df.unionByName(self.read_attempts(table, newer_attempts))
            if newer_attempts
            else snapshot_df
        )

    def read_attempts(self, table: str, attempts: dict[int, str]) -> DataFrame:
        """Read the rows that the given attempts wrote to ``table``."""
        if not attempts:
            raise LookupError(f"No batch has been committed in {self.folder}")
        reader = self.spark.read.option("basePath", f"{self.folder}/{table}")
        if table in self.schemas:
            reader = reader.schema(self.schemas[table])
        paths = [
            self.path(table, batch_no, attempt_id)
            for batch_no, attempt_id in attempts.items()
        ]
        return reader.parquet(*paths).drop("attempt")

    def path(self, table: str, batch_no: int, attempt_id: str) -> str:
        """Return the partition path of ``table`` for a batch attempt."""
        return f"{self.folder}/{table}/batch_no={batch_no}/attempt={attempt_id}"


class Batch:
    """A single batch attempt. It reads its own writes, which other readers see only after ``commit``."""

    def __init__(self, log: BatchLog, batch_no: int) -> None:
        self.log = log
        self.number = batch_no
        self.earlier = log.committed()
        self._attempt = f"a{uuid.uuid4().hex}"
        self._written: set[str] = set()

    def write(self, table: str, df: DataFrame) -> DataFrame:
        """Write ``df`` to ``table`` in this batch and return a DataFrame backed by the written files."""
        path = self.log.path(table, self.number, self._attempt)
        df.write.parquet(path)
        self.log.schemas[table] = df.schema
        self._written.add(table)
        return self.log.spark.read.schema(df.schema).parquet(path)

    def read(
        self, table: str, batch_numbers: Collection[int] | None = None
    ) -> DataFrame:
        """Read ``table``, including this attempt's writes, optionally limited to ``batch_numbers``."""
        attempts = self.earlier | (
            {self.number: self._attempt} if table in self._written else {}
        )
        if batch_numbers is None:
            return self.log.read_history(table, attempts)
        return self.log.read_attempts(
            table, {batch_no: attempts[batch_no] for batch_no in batch_numbers}
        )

    def commit(self) -> None:
        """Atomically publish all writes by creating the commit marker."""
        touch(
            self.log.spark, f"{self.log.folder}/_commits/{self.number}-{self._attempt}"
        )


def _get_latest_records(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each key's rows from its latest batch. Only rows of possibly updated keys are shuffled and ranked."""
    bit_position = {
        "_word": pmod(shiftright(xxhash64(*keys), 6), _BITMAP_WORDS),
        "_bit": pmod(xxhash64(*keys), 64),
    }
    updated_keys_df = (
        df.groupBy(*keys)
        .agg((F.min("batch_no") < F.max("batch_no")).alias("_revised"))
        .where("_revised")
    )
    bitmap_df = (
        updated_keys_df.withColumns(bit_position)
        .groupBy("_word")
        .agg(expr("bit_or(shiftleft(1L, int(_bit))) AS _bits"))
    )
    joined_df = df.withColumns(bit_position).join(broadcast(bitmap_df), "_word", "left")
    maybe_updated = expr("getbit(coalesce(_bits, 0L), int(_bit)) = 1")
    recency_rank = rank().over(Window.partitionBy(*keys).orderBy(desc("batch_no")))
    latest_df = (
        joined_df.where(maybe_updated)
        .withColumn("_age", recency_rank)
        .where("_age = 1")
        .drop("_age")
    )
    return joined_df.where(~maybe_updated).union(latest_df).drop(*bit_position, "_bits")
