"""Spark session helpers for creation, scoped configuration, caching and concurrent actions."""

import threading
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

_SESSION_CONF = {
    "spark.ui.enabled": "false",
    # Recording the Python call site of every column expression slows down building wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Iterations and micro-batches reuse generated code, but exceed the default cache size of 100 classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # With isolation, each streaming query gets its own class loader and recompiles the generated code.
    "spark.sql.artifact.isolation.enabled": "false",
}

_defaults_lock = threading.Lock()
_defaults_ref_counts: Counter[tuple[SparkSession, str]] = Counter()


def open_session(
    app_name: str = "venuepulse", conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session, applying ``conf`` on top of the settings from ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**_SESSION_CONF, **(conf or {})})
        .getOrCreate()
    )


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def default_conf(spark: SparkSession, defaults: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply defaults for config keys that are not set on the session.

    Keys are reference-counted, so when blocks overlap across threads, a key stays set until the last one exits.
    """
    with _defaults_lock:
        applied_keys = [
            key
            for key in defaults
            if _defaults_ref_counts[spark, key] or spark.conf.get(key, None) is None
        ]
        for key in applied_keys:
            spark.conf.set(key, defaults[key])
            _defaults_ref_counts[spark, key] += 1
    try:
        yield
    finally:
        with _defaults_lock:
            for key in applied_keys:
                _defaults_ref_counts[spark, key] -= 1
                if not _defaults_ref_counts[spark, key]:
                    del _defaults_ref_counts[spark, key]
                    spark.conf.unset(key)


@contextmanager
def cached(table: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for the duration of the block.

    The cache is populated eagerly, so that downstream joins are planned with its actual size and partitioning.
    """
    # Let AQE coalesce partitions, or a small aggregate would be cached with the full shuffle partition count.
    with default_conf(
        table.sparkSession,
        {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"},
    ):
        table.persist()
    try:
        table.count()
        yield table
    finally:
        table.unpersist()


@contextmanager
def kept_on_disk(table: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame to executor disks for the duration of the block, so that it is computed only once.

    Unlike ``cached``, this is lazy and preserves the partitioning.
    """
    table.persist(StorageLevel.DISK_ONLY)
    try:
        yield table
    finally:
        table.unpersist()


def map_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run a few independent Spark actions concurrently, so that small ones don't leave the cluster idle.

    Waits for all of them to finish, then raises the first exception, if any.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
    return [future.result() for future in futures]
