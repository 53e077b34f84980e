"""SparkSession setup and helpers for running independent Spark actions concurrently."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Above 2000 shuffle partitions, tasks report only average block sizes, which would hide skew.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Split skewed partitions even if it adds a shuffle, and use shuffled hash joins for small partitions.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Spark's default INT96 timestamps have no statistics, which prevents data skipping on period filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Use smaller batches because one row can hold an entire file or a page of hundreds of records.
    "spark.sql.parquet.columnarReaderBatchSize": "1024",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression slows down building wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with the recommended settings. Master and resources come from ``spark-submit``."""
    config = {**SETTINGS, **(overrides or {})}
    return SparkSession.builder.appName("streetdues").config(map=config).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the partition count for shuffles that Spark cannot or must not coalesce.

    If none is configured, a local session uses one partition per core. A cluster keeps Spark's default,
    since under dynamic allocation the current core count does not reflect the size of the job.
    """
    if is_local(spark) and spark.conf.get("spark.sql.shuffle.partitions", None) is None:
        return spark.sparkContext.defaultParallelism
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def num_partitions_for_size(spark: SparkSession, size_bytes: int | None) -> int:
    """Return ``shuffle_partitions``, increased if needed to keep partitions near the target size."""
    return max(
        shuffle_partitions(spark), (size_bytes or 0) // target_partition_bytes(spark)
    )


def target_partition_bytes(spark: SparkSession) -> int:
    """Return the session's advisory partition size in bytes."""
    advisory_size = spark.conf.get(
        "spark.sql.adaptive.advisoryPartitionSizeInBytes", "64m"
    )
    return getattr(
        spark._jvm, "org.apache.spark.network.util.JavaUtils"
    ).byteStringAsBytes(advisory_size)


def input_bytes(df: DataFrame) -> int | None:
    """Return the total input file size of ``df`` without running a job, or None if it has non-file sources."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    scans = [leaves.apply(i) for i in range(leaves.size())]
    if any(scan.nodeName() != "LogicalRelation" for scan in scans):
        return None
    return sum(scan.relation().sizeInBytes() for scan in scans)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently and return their results in argument order.

    Waits for all actions to finish. If any failed, the first exception in argument order is raised.
    """
    inherit_job_group = inheritable_thread_target(spark)
    with ThreadPoolExecutor(max_workers=max(1, len(actions))) as pool:
        futures = [
            pool.submit(copy_context().run, inherit_job_group(action))
            for action in actions
        ]
    return [future.result() for future in futures]
