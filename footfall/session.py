"""Helpers for creating a Spark session, temporarily overriding its settings and running actions concurrently."""

import math
import threading
from collections.abc import Callable, Collection, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    # Joins and partitioned writes rely on adaptive query execution to split skewed keys.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Iterations and micro-batches rerun the same query plans. With a shared class loader and a larger codegen
    # cache, each plan's generated code is compiled only once.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Capturing the Python call site of every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

# Target on-disk input size for a task that holds its rows in memory. Data can expand up to 30x in hash tables.
TASK_BYTES = 8 * 1024**2

# Inputs that would exceed this task count get larger tasks instead, which spill to disk if necessary.
MAX_TASKS = 50_000

# Approximate ratio of shuffle size to on-disk size for log rows.
_SHUFFLE_EXPANSION_FACTOR = 4

_SETTINGS_LOCK = threading.RLock()

Item = TypeVar("Item")
Result = TypeVar("Result")


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the one set by ``spark-submit``."""
    builder = SparkSession.builder.appName("footfall").config(
        map={**DEFAULT_SPARK_CONF, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override Spark SQL settings, restoring the previous values on exit."""
    with _SETTINGS_LOCK:
        previous = {name: spark.conf.get(name, None) for name in settings}
        try:
            for name, value in settings.items():
                spark.conf.set(name, value)
            yield
        finally:
            for name, value in previous.items():
                if value is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, value)


def estimate_task_count(spark: SparkSession, size_bytes: int) -> int:
    """Estimate the task count for ``size_bytes`` of on-disk data, as a positive multiple of the core count."""
    num_cores = spark.sparkContext.defaultParallelism
    return num_cores * max(
        1, math.ceil(min(size_bytes / TASK_BYTES, MAX_TASKS) / num_cores)
    )


def small_task_settings(spark: SparkSession, size_bytes: int = 0) -> dict[str, str]:
    """Return settings that scale the task count, rather than the task size, with ``size_bytes`` of on-disk input.

    Session settings that already produce smaller tasks take precedence.
    """
    task_bytes = max(TASK_BYTES, size_bytes // MAX_TASKS)
    parse_bytes = getattr(
        spark.sparkContext._jvm, "org.apache.spark.network.util.JavaUtils"
    ).byteStringAsBytes
    settings = {
        name: min(task_bytes, parse_bytes(spark.conf.get(name)))
        for name in (
            "spark.sql.files.maxPartitionBytes",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes",
        )
    }
    for name in (
        "spark.sql.shuffle.partitions",
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum",
    ):
        if num_partitions := spark.conf.get(name):
            settings[name] = max(
                int(num_partitions),
                min(
                    MAX_TASKS,
                    math.ceil(_SHUFFLE_EXPANSION_FACTOR * size_bytes / task_bytes),
                ),
            )
    return {name: str(value) for name, value in settings.items()}


@contextmanager
def side_by_side(
    spark: SparkSession, action: Callable[[Item], Result], items: Collection[Item]
) -> Iterator[list[Future[Result]]]:
    """Submit a Spark action for each item and yield the futures, waiting for all of them on exit.

    Uses up to one thread per item, so ``items`` should be small.
    """
    with ThreadPoolExecutor(max_workers=max(len(items), 1)) as pool:
        # Each thread needs its own copy of the caller's Spark local properties.
        yield [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Collection[Item]
) -> list[Result]:
    """Run a Spark action concurrently for each item in a small collection and return the results in input order."""
    with side_by_side(spark, action, items) as futures:
        return [future.result() for future in futures]
