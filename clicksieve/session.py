"""Helpers for the caller's Spark session. Cluster sizing is left to spark-submit."""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from clicksieve.settings import ROWS_PER_TASK

Result = TypeVar("Result")

MAX_CONCURRENT_ACTIONS = 4


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.startswith("local")


def core_count(spark: SparkSession) -> int:
    """Return the number of tasks the cluster can run concurrently (its default parallelism)."""
    return spark.sparkContext.defaultParallelism


def shuffle_partition_count(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions."""
    initial = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial or spark.conf.get("spark.sql.shuffle.partitions"))


def task_count(spark: SparkSession, rows: int) -> int:
    """Return the task count at ``ROWS_PER_TASK``, rounded up to a multiple of the core count."""
    cores = core_count(spark)
    return cores * max(math.ceil(rows / (cores * ROWS_PER_TASK.of(spark))), 1)


def partition_by_keys(rows: DataFrame, keys: Sequence[str], max_rows: int) -> DataFrame:
    """Repartition by key, scaling the partition count with the row count bound ``max_rows``.

    Spark sizes partitions by compressed bytes, capped at the session's shuffle partition count.
    Narrow rows use many times that much memory once a task aggregates or sorts them.
    """
    spark = rows.sparkSession
    if max_rows <= ROWS_PER_TASK.of(spark):
        return rows.repartition(*keys)
    return rows.repartition(task_count(spark, max_rows), *keys)


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply SQL settings, restoring the previous values on exit."""
    previous = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def session_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> AbstractContextManager:
    """Like ``session_settings``, but without overriding values already set on the session."""
    defaults = {
        key: value
        for key, value in settings.items()
        if spark.conf.get(key, None) is None
    }
    return session_settings(spark, defaults)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame and unpersist it on exit. Lineage is kept, so lost blocks are recomputed."""
    # Without AQE coalescing, even a small cached DataFrame keeps all its shuffle partitions.
    coalesce_conf = {
        "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
    }
    with session_defaults(rows.sparkSession, coalesce_conf):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(
    spark: SparkSession,
    actions: Iterable[Callable[[], Result]],
    at_once: int = MAX_CONCURRENT_ACTIONS,
) -> list[Result]:
    """Run independent Spark actions concurrently to use cores that would otherwise be idle."""
    with ThreadPoolExecutor(at_once) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
