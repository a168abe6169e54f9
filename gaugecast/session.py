"""SparkSession setup and the tuning settings that the library reads from the session config."""

import math
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # The JVM does not JIT-compile larger methods, so very wide rows are faster without whole-stage codegen.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # A micro-batch needs more generated classes than the default cache holds, which would force recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # A year of one device's readings fits in a window's in-memory buffer.
    "spark.sql.windowExec.buffer.in.memory.threshold": "131072",
    # Telemetry compresses to about eight bytes per row, so even small files benefit from multiple tasks.
    "spark.sql.files.openCostInBytes": "256k",
    # Recording the Python call site of every expression slows down the building of wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

# Each can be overridden with spark.gaugecast.<name>. They affect plan selection but never change results.
SETTING_DEFAULTS = {
    "minBlockRows": 8_000,
    "broadcastBytes": 16 * 1024 * 1024,
    "broadcastRows": 1_000_000,
    "stationScanLimit": 512,
    "minBuckets": 16,
    "bucketBytes": 32 * 1024 * 1024,
    "taskRows": 500_000,
    "smallFileBytes": 256 * 1024,
}

# Maximum factor by which the task count is increased to use otherwise idle cores.
_MAX_SHARING = 16


def build_session(
    master: str | None = None, config: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. `master` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("gaugecast").config(
        map={**SESSION_DEFAULTS, **(config or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_setting(spark: SparkSession, name: str) -> int:
    """Return one of the library's tuning settings."""
    return int(spark.conf.get(f"spark.gaugecast.{name}", str(SETTING_DEFAULTS[name])))


def get_task_slots(spark: SparkSession) -> int:
    """Return the number of tasks the cluster can run concurrently."""
    return spark.sparkContext.defaultParallelism


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_task_count(spark: SparkSession, n_rows: int) -> int:
    """Estimate a task count that lets each task sort its partition in memory.

    Spark sizes tasks by compressed bytes, which greatly underestimates the in-memory size of telemetry.
    """
    required_tasks = n_rows / get_setting(spark, "taskRows")
    return max(
        1,
        math.ceil(required_tasks),
        min(get_task_slots(spark), math.ceil(required_tasks * _MAX_SHARING)),
    )


@contextmanager
def small_splits(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap the input split size, unless already set, so that compact table splits can be sorted in memory."""
    conf_key = "spark.sql.files.maxPartitionBytes"
    if is_unset := spark.conf.get(conf_key, None) is None:
        spark.conf.set(conf_key, "16m")
    try:
        yield
    finally:
        if is_unset:
            spark.conf.unset(conf_key)


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently and return their results. Overlapping their Spark jobs reduces idle time."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
        return [future.result() for future in futures]
