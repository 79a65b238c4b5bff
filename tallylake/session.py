"""Helpers for creating a Spark session, applying temporary config and running independent actions concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

TASK_ROWS = 1_000_000
MAX_CONCURRENT_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"

DEFAULT_SPARK_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Each task writes to only a few edition partitions, so it can keep a writer open for each and skip the sort.
    MAX_CONCURRENT_WRITERS_KEY: "8",
    # Recording the Python call site of every column expression slows down building wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def get_session(conf: Mapping[str, str] | None = None) -> SparkSession:
    """Return a session with the library's default config; master and resources come from ``spark-submit``."""
    return (
        SparkSession.builder.appName("tallylake")
        .config(map={**DEFAULT_SPARK_CONF, **(conf or {})})
        .getOrCreate()
    )


def get_local_session(
    cores: int, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a local-mode session tuned for ``cores`` threads and small files."""
    local_conf = {
        "spark.master": f"local[{cores}]",
        "spark.sql.shuffle.partitions": str(cores),
        "spark.sql.files.openCostInBytes": "512k",
        "spark.ui.showConsoleProgress": "false",
    }
    return get_session({**local_conf, **(conf or {})})


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count, which serves as a proxy for cluster size."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def session_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply config defaults, skipping keys already set on the session.

    The changes are visible to other threads, so only use this for settings that are safe to change mid-query.
    """
    missing = {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }
    for key, value in missing.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in missing:
            spark.conf.unset(key)


@contextmanager
def tasks_sized_for(table: DataFrame) -> Iterator[None]:
    """Temporarily raise scan and shuffle parallelism to about ``TASK_ROWS`` rows of a stored table per task.

    Spark splits scans by compressed size and shuffles into a fixed number of partitions, so the rows each task
    sorts or groups would otherwise grow with the table. Never lowers parallelism or overrides explicit settings.
    """
    spark = table.sparkSession
    num_tasks = -(-table.count() // TASK_ROWS)
    default_counts = {
        "spark.sql.files.minPartitionNum": spark.sparkContext.defaultParallelism,
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": get_shuffle_partitions(
            spark
        ),
    }
    with session_defaults(
        spark,
        {
            key: str(num_tasks)
            for key, count in default_counts.items()
            if num_tasks > count
        },
    ):
        yield


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one Spark action per item concurrently, overlapping short stages to improve cluster utilization.

    Waits for all actions to finish before raising the first failure, if any.
    """
    items = list(items)
    with ThreadPoolExecutor(max(len(items), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
    return [future.result() for future in futures]
