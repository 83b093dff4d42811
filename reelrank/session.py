"""SparkSession setup, default Spark configuration and parallelism helpers."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

STARTUP_DEFAULTS = {
    "spark.app.name": "reelrank",
    "spark.sql.session.timeZone": "UTC",
    # Recording the Python call site of every expression makes plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Streaming and model training reuse more plans than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "1000",
}
SQL_DEFAULTS = {
    # Split skewed join partitions, even if that introduces an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    # This threshold applies to sizes measured at runtime, not to estimates.
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "32m",
    # Streaming state holds every request and rated user-movie pair, so keep it off the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Unlike INT96, this type has the statistics that let timestamp filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

MIN_BLOCK_ROWS = 10_000
PREFERRED_BLOCKS = 8


def build_session(conf: Mapping[str, object] | None = None) -> SparkSession:
    """Get or create a SparkSession, with ``conf`` overriding the defaults."""
    builder = SparkSession.builder.config(map=STARTUP_DEFAULTS | dict(conf or {}))
    return apply_defaults(builder.getOrCreate())


def apply_defaults(spark: SparkSession) -> SparkSession:
    """Apply defaults for unset config keys. Explicitly set values take precedence."""
    defaults = dict(SQL_DEFAULTS)
    if spark.conf.get("spark.sql.autoBroadcastJoinThreshold", None) is not None:
        del defaults["spark.sql.adaptive.autoBroadcastJoinThreshold"]
    if is_local(spark):
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode, with no separate executor processes."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the partition count for CPU-bound stages, which must not be coalesced by size."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def task_slots(spark: SparkSession) -> int:
    """Return the partition count for stages with per-task overhead.

    This targets a single wave of tasks, with a minimum in case executors have not registered yet.
    """
    return max(PREFERRED_BLOCKS, spark.sparkContext.defaultParallelism)


def get_block_count(num_rows: int, max_block_rows: int) -> int:
    """Return the number of blocks to partition a model's training data into.

    The count depends only on the data, so training is reproducible on a cluster of any size.
    """
    target_blocks = min(PREFERRED_BLOCKS, math.ceil(num_rows / MIN_BLOCK_ROWS))
    return max(1, target_blocks, math.ceil(num_rows / max_block_rows))


def map_concurrently(
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = 8,
) -> list[Result]:
    """Run independent Spark jobs concurrently and return their results in input order.

    All jobs finish before the first failure, if any, is raised.
    """
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
    return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *funcs: Callable[[], object]) -> list:
    """Run independent zero-argument callables concurrently. See ``map_concurrently``."""
    return map_concurrently(spark, lambda func: func(), funcs)
