"""Spark session defaults and a helper for running independent Spark actions concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

# These settings do not affect results; they mitigate data skew and limit resource growth in long-running jobs.
RECOMMENDED_CONFIG = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

# Use the RocksDB state store with changelog checkpointing, so each micro-batch uploads only its state changes.
_STATE_STORE = "spark.sql.streaming.stateStore"
ROCKSDB_STATE_CONFIG = {
    f"{_STATE_STORE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE}.rocksdb.trackTotalNumberOfRows": "false",
}

# Prevent AQE from coalescing small but expensive-to-process data into a single partition.
SMALL_PARTITION_CONFIG = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "32k"
}

# Use a shuffled hash join when every build-side partition is small, to avoid sorting or spilling the other side.
SHUFFLED_HASH_JOIN_CONFIG = {
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m"
}

_MAX_CONCURRENT_ACTIONS = 12


def session_builder(app_name: str = "leafline") -> SparkSession.Builder:
    """Return a builder with the recommended config. Set the master and resources through ``spark-submit``."""
    return SparkSession.builder.appName(app_name).config(map=RECOMMENDED_CONFIG)


@contextmanager
def defaults(spark: SparkSession, options: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply the config options that are not already set on the session."""
    unset_keys = [key for key in options if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, options[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent actions concurrently, so small jobs do not leave the cluster underutilized.

    Returns results in input order. Any exception is re-raised only after all actions have finished.
    """
    with ThreadPoolExecutor(_MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
