"""Helpers for starting and awaiting streaming queries."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from streetdues.policy import Policy
from streetdues.session import num_partitions_for_size
from streetdues.sources.folders import Folder
from streetdues.sources.warehouse import Warehouse

# State has one entry per business or closure, which is too large to keep on the executor heap.
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_CONF_LOCK = threading.Lock()


@dataclass(frozen=True)
class Pace:
    """Trigger and rate limit settings for a streaming query.

    Attributes:
        every: The processing-time trigger interval, such as ``1 minute``. If omitted, the query
            processes all available input and stops, which suits scheduled runs.
        max_files: The maximum number of files per micro-batch.
    """

    every: str | None = None
    max_files: int | None = None

    @property
    def source_options(self) -> dict[str, str]:
        return {"maxFilesPerTrigger": str(self.max_files)} if self.max_files else {}


AVAILABLE_NOW = Pace()


def start_stream(
    writer: DataStreamWriter,
    warehouse: Warehouse,
    name: str,
    trigger_config: Pace,
    policy: Policy | None = None,
    source_dir: str | None = None,
) -> StreamingQuery:
    """Start or resume a streaming query, checkpointing under the warehouse root.

    A query started with a ``policy`` can only resume with the same one; otherwise its table would
    mix amounts from both policies. The number of state partitions is fixed on the first start,
    based on the size of ``source_dir`` at that time.
    """
    spark = warehouse.spark
    checkpoint_dir = f"{warehouse.root}/streams/{name}"
    if policy:
        _ensure_policy_unchanged(Folder(spark, f"{checkpoint_dir}_policy"), policy)
    trigger = (
        {"processingTime": trigger_config.every}
        if trigger_config.every
        else {"availableNow": True}
    )
    is_first_start = not Folder(spark, checkpoint_dir).exists()
    num_partitions = num_partitions_for_size(
        spark,
        Folder(spark, source_dir).size() if source_dir and is_first_start else None,
    )
    with _temporary_conf_defaults(
        spark,
        {**_ROCKSDB_STATE_CONF, "spark.sql.shuffle.partitions": str(num_partitions)},
    ):
        return writer.trigger(**trigger).start(checkpointLocation=checkpoint_dir)


def foreach_batch_writer(
    df: DataFrame,
    process_batch: Callable[[DataFrame, int], object],
    output_mode: str = "update",
) -> DataStreamWriter:
    """Build a writer that calls ``process_batch`` with each micro-batch and its ID.

    In update mode, an aggregation emits only the rows that the batch updated.
    A batch retried after a failure has the same rows and ID, so upserting it is idempotent.
    """
    return df.writeStream.outputMode(output_mode).foreachBatch(process_batch)


def await_streams(queries: Iterable[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    active_queries = list(queries)
    try:
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
    finally:
        for query in active_queries:
            query.stop()


def _ensure_policy_unchanged(marker_dir: Folder, policy: Policy) -> None:
    if not marker_dir.children():
        marker_dir.create(policy.digest)
    elif not marker_dir.exists(policy.digest):
        raise ValueError(
            f"the stream was first started under other payment rules; see {marker_dir.location}"
        )


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``defaults`` to unset session configs. A streaming query copies them when it starts."""
    with _CONF_LOCK:
        unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
        try:
            for key in unset_keys:
                spark.conf.set(key, defaults[key])
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
