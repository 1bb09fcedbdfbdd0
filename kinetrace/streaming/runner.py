"""Run streaming queries that write to a batch log, and replay stored tables through them."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from kinetrace.operators.portions import plan_chunks
from kinetrace.session import SNAPSHOT_BATCHES, changed_settings, get_setting
from kinetrace.sources.batch_log import Batch, BatchLog
from kinetrace.sources.storage import list_dir, make_dir, write_atomically


@dataclass(frozen=True)
class Sink:
    """A streaming DataFrame and the function that writes each of its micro-batches to a batch log.

    Log batch numbers match the micro-batch IDs, so replaying a batch after a failure is idempotent.
    ``state_partitions`` avoids spreading a small state over all of a large cluster's shuffle partitions.
    ``folded`` maps table names to their upsert keys; these tables are compacted into a snapshot
    every ``spark.kinetrace.snapshotBatches`` batches.
    """

    stream: DataFrame
    log: BatchLog
    write: Callable[[Batch, DataFrame], object]
    output_mode: str = "append"
    state_partitions: int | None = None
    folded: Mapping[str, Sequence[str]] = field(default_factory=dict)

    def start(self, trigger: Mapping[str, object] | None = None) -> StreamingQuery:
        """Start the query or resume from the checkpoint in the log directory. By default, stop once caught up."""
        writer = (
            self.stream.writeStream.outputMode(self.output_mode)
            .foreachBatch(self._process)
            .option("checkpointLocation", f"{self.log.folder}/_checkpoint")
            .trigger(**(trigger or {"availableNow": True}))
        )
        if self.state_partitions is None:
            return writer.start()
        # A query copies the session config at startup, and its state partition count is fixed from then on.
        with changed_settings(
            self.stream.sparkSession,
            {"spark.sql.shuffle.partitions": self.state_partitions},
        ):
            return writer.start()

    def _process(self, batch_df: DataFrame, batch_no: int) -> None:
        if not self.log.apply(batch_no, lambda batch: self.write(batch, batch_df)):
            # Stateful operators update their state only if their output is consumed.
            batch_df.write.format("noop").mode("append").save()
        if (batch_no + 1) % get_setting(self.log.spark, SNAPSHOT_BATCHES) == 0:
            for table, keys in self.folded.items():
                self.log.snapshot(table, keys)


def read_inbox(
    spark: SparkSession, base_dir: str, schema: StructType | str
) -> DataFrame:
    """Recursively read the Parquet files in the ``inbox`` directory of ``base_dir`` as a stream."""
    inbox_dir = f"{base_dir}/inbox"
    make_dir(spark, inbox_dir)
    return (
        spark.readStream.schema(schema)
        .option("recursiveFileLookup", True)
        .parquet(inbox_dir)
    )


def replay(
    df: DataFrame,
    arrival_order: Column,
    base_dir: str,
    *sinks: Sink,
    num_chunks: int = 3,
) -> None:
    """Replay ``df`` into the ``inbox`` directory of ``base_dir`` in chunks ordered by ``arrival_order``.

    After each chunk, the sinks resume from their checkpoints, process the available data and stop.
    If an earlier run populated the inbox, any missing rows are written as one additional chunk.
    """
    spark = df.sparkSession
    inbox_dir = f"{base_dir}/inbox"
    is_rerun = bool(list_dir(spark, inbox_dir))
    for chunk_no, chunk_filter in enumerate(
        plan_chunks(df, arrival_order, num_chunks, base_dir)
    ):
        chunk_dir = f"{inbox_dir}/delivery-{chunk_no}"
        if not list_dir(spark, chunk_dir):
            write_atomically(df.where(chunk_filter), chunk_dir, f"{base_dir}/_staging")
        process_available_data(*sinks)
    if is_rerun:
        missing_df = df.exceptAll(
            spark.read.schema(df.schema).parquet(inbox_dir, recursiveFileLookup=True)
        )
        if missing_df.count():
            write_atomically(
                missing_df,
                f"{inbox_dir}/delivery-{len(list_dir(spark, inbox_dir))}",
                f"{base_dir}/_staging",
            )
            process_available_data(*sinks)


def process_available_data(*sinks: Sink) -> None:
    """Run the sinks concurrently until they have processed all available data."""
    queries: list[StreamingQuery] = []
    try:
        queries.extend(sink.start() for sink in sinks)
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()
