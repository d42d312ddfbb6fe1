"""SparkSession setup, tuning settings and concurrent job submission."""

import math
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

BROADCAST_BYTES_KEY = "spark.loanflow.broadcastBytes"
ROWS_PER_TASK_KEY = "spark.loanflow.rowsPerTask"

# These settings reduce runtime and storage use without affecting results.
JOB_SPARK_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "256",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Multiplier applied to `get_rows_per_task` for tasks that sort or group narrow rows.
_NARROW_ROWS_FACTOR = 10

Result = TypeVar("Result")


def build_session(app_name: str = "loanflow") -> SparkSession:
    """Get or create the session for a CLI job. Master and resources come from ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name).config(map=JOB_SPARK_CONF).getOrCreate()
    )


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the maximum measured size, in bytes, at which a lookup table is broadcast."""
    return int(spark.conf.get(BROADCAST_BYTES_KEY, str(64 << 20)))


def get_rows_per_task(spark: SparkSession) -> int:
    """Return the row count above which a sort, join key or training set is split across tasks."""
    return int(spark.conf.get(ROWS_PER_TASK_KEY, "50000"))


def get_narrow_rows_per_task(spark: SparkSession) -> int:
    """Return the maximum number of narrow rows that one task should sort or group."""
    return _NARROW_ROWS_FACTOR * get_rows_per_task(spark)


def compute_num_tasks(spark: SparkSession, n_rows: int) -> int:
    """Return the task count to sort or group ``n_rows`` narrow rows with bounded task size."""
    min_tasks = math.ceil(n_rows / get_narrow_rows_per_task(spark))
    return max(min_tasks, spark.sparkContext.defaultParallelism)


def run_concurrently(
    spark: SparkSession, steps: Iterable[Callable[[], Result]], parallelism: int = 8
) -> list[Result]:
    """Run independent steps concurrently so that straggler tasks don't leave the cluster idle.

    Results are returned in the order of ``steps``. Each step inherits the caller's job group and
    scheduler pool, and the first failure is raised.
    """
    with ThreadPoolExecutor(parallelism) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)
