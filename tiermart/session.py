"""Spark session configuration and concurrent execution of independent Spark jobs."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# Enough to load every table of a layer concurrently.
MAX_CONCURRENT_JOBS = 9

RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Prefer a shuffled hash join to a sort-merge join when every partition is small enough.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Streaming state grows with the data, so keep it on disk and use changelog checkpointing.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # A refresh generates several hundred classes and reuses them for every delivery.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # Capturing the Python call site of every expression takes longer than query planning.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def session_builder(app_name: str = "tiermart") -> SparkSession.Builder:
    """Return a builder with the recommended settings. Resource sizing is left to the deployment."""
    return SparkSession.builder.appName(app_name).config(map=RECOMMENDED_SETTINGS)


def use_utc(spark: SparkSession) -> None:
    """Set the session time zone to UTC, in which naive timestamps, dates and months are defined."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run `job` for each item in a thread pool, so jobs on small tables can use idle executors."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        # Each thread needs its own copy of the caller's job group and scheduler properties.
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]
