"""Spark session setup, library settings, size-checked broadcasts and concurrent job submission."""

import pickle
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import cache
from threading import Lock
from typing import Generic, TypeVar

from pyspark import Broadcast, cloudpickle, inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_GROUP_ROWS = "spark.kinetrace.maxGroupRows"
MAX_BROADCAST_ROWS = "spark.kinetrace.maxBroadcastRows"
MAX_BROADCAST_NODES = "spark.kinetrace.maxBroadcastNodes"
MAX_BROADCAST_BYTES = "spark.kinetrace.maxBroadcastBytes"
CONCURRENT_JOBS = "spark.kinetrace.concurrentJobs"
SNAPSHOT_BATCHES = "spark.kinetrace.snapshotBatches"

_DEFAULTS = {
    MAX_GROUP_ROWS: 100_000,
    MAX_BROADCAST_ROWS: 100_000,
    MAX_BROADCAST_NODES: 8_000_000,
    MAX_BROADCAST_BYTES: 512 << 20,
    CONCURRENT_JOBS: 6,
    SNAPSHOT_BATCHES: 50,
}

_RECOMMENDED = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Aggregate sorted input one group at a time, so a task buffers the values of one bucket instead of 128.
    "spark.sql.execution.replaceHashWithSortAgg": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.unix.domain.socket.enabled": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def create_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session with the recommended settings. The jobs also run in any other session."""
    builder = SparkSession.builder.appName("kinetrace")
    builder = builder.config(map={**_RECOMMENDED, **(settings or {})})
    return (builder.master(master) if master else builder).getOrCreate()


def get_setting(spark: SparkSession, name: str) -> int:
    """Read a library setting from the session config, falling back to its default."""
    return int(spark.conf.get(name, str(_DEFAULTS[name])))


@contextmanager
def changed_settings(
    spark: SparkSession, values: Mapping[str, object]
) -> Iterator[None]:
    """Temporarily override session settings, restoring them on exit."""
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, str(value))
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def check_broadcast_size(
    spark: SparkSession, size_bytes: int, description: str
) -> None:
    """Raise if fitted state exceeds ``spark.kinetrace.maxBroadcastBytes``. Call before transferring it."""
    if size_bytes > get_setting(spark, MAX_BROADCAST_BYTES):
        raise ValueError(
            f"{description} would take {size_bytes} bytes, more than {MAX_BROADCAST_BYTES}"
        )


class SharedBroadcast(Generic[Item]):
    """A callable broadcast that deserialises its value once. As a context manager, it is destroyed on exit."""

    def __init__(self, packed: Broadcast) -> None:
        self._packed = packed
        self._unpacked: list[Item] = []

    def __call__(self) -> Item:
        if not self._unpacked:
            self._unpacked.append(pickle.loads(self._packed.value))
        return self._unpacked[0]

    def __enter__(self) -> "Shared[Item]":
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._packed.destroy()


def broadcast_checked(
    spark: SparkSession, value: Item, description: str
) -> SharedBroadcast[Item]:
    """Broadcast ``value`` after checking its serialised size."""
    serialised = cloudpickle.dumps(value)
    check_broadcast_size(spark, len(serialised), description)
    return SharedBroadcast(spark.sparkContext.broadcast(serialised))


def memoize(compute: Callable[[], Result]) -> Callable[[], Result]:
    """Return a thread-safe wrapper that runs ``compute`` once, on first use, and caches the result."""
    lock, cached_compute = Lock(), cache(compute)

    def get() -> Result:
        with lock:
            return cached_compute()

    return get


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``action`` to each item in a thread pool, so that their Spark jobs run concurrently."""
    with ThreadPoolExecutor(get_setting(spark, CONCURRENT_JOBS)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent actions concurrently and return their results in order."""
    return map_concurrently(spark, lambda action: action(), actions)
