"""Helpers for running vectorized code on size-limited Arrow batches inside Spark tasks.

A task processes one slice of texts at a time. Texts are never split, so peak memory depends on the longest.
Null texts become empty strings, and invalid UTF-8 bytes become replacement characters.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, expr, lit, make_valid_utf8

from streetdues.llm.arrays import split_by_size
from streetdues.sources.shipping import distribute_package

Batches = Iterator[pa.RecordBatch]

MAX_SLICE_BYTES = 512 << 10

_SUM_CHUNK = 1 << 15
_SUM_FAN_IN = 1 << 10

# Several copies of each batch are held off-heap, so Spark's 64 MB default is too large.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 6 << 20

_worker_cache: dict[Hashable, object] = {}


def prepare_tasks(spark: SparkSession) -> None:
    """Distribute the package to executors and cap the Arrow batch size unless it is already configured."""
    distribute_package(spark)
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def get_cached_model[Model](key: Hashable, factory: Callable[[], Model]) -> Model:
    """Get or build a model cached across tasks. Each Python worker caches one model; a new key evicts it."""
    if key not in _worker_cache:
        _worker_cache.clear()
        pa.default_memory_pool().release_unused()
        _worker_cache[key] = factory()
    return _worker_cache[key]


def sanitize_text(column: Column | str = "text") -> Column:
    return make_valid_utf8(coalesce(column, lit("")))


def slice_batches(
    batches: Iterable[pa.RecordBatch],
    column: str = "text",
    limit: int = MAX_SLICE_BYTES,
) -> Batches:
    """Split ``batches`` into slices with roughly ``limit`` bytes in ``column``."""
    for batch in batches:
        for row_slice in split_by_size(
            pc.binary_length(batch[column]).to_numpy(), limit
        ):
            yield batch[row_slice]


def map_batches(df: DataFrame, func: Callable[[Batches], Batches], schema) -> DataFrame:
    prepare_tasks(df.sparkSession)
    return df.mapInArrow(func, schema)


def of_text(
    spark: SparkSession,
    func: Callable[[pa.Array], pa.Array],
    result_type: str,
    text: Column | str = "text",
    slice_bytes: int = MAX_SLICE_BYTES,
) -> Column:
    """Apply ``func`` as an Arrow UDF to whole texts, in slices of roughly ``slice_bytes``."""

    @arrow_udf(result_type)
    def text_udf(texts: pa.Array) -> pa.Array:
        slices = split_by_size(pc.binary_length(texts).to_numpy(), slice_bytes)
        return pa.concat_arrays([func(texts[row_slice]) for row_slice in slices])

    prepare_tasks(spark)
    return text_udf(sanitize_text(text))


def sum_partition_vectors(
    df: DataFrame, partition_func: Callable[[Batches], np.ndarray], size: int
) -> np.ndarray:
    """Sum the vectors of length ``size`` that ``partition_func`` returns for each partition of ``df``.

    Vectors are shuffled as compressed chunks and summed with a two-level tree aggregation, so neither
    a task nor the driver has to hold every partition's vector in memory.
    """
    schema = "chunk int, task int, sums binary"
    arrow_schema = pa.schema(
        {"chunk": pa.int32(), "task": pa.int32(), "sums": pa.binary()}
    )

    def emit_chunks(batches: Batches) -> Batches:
        vector = partition_func(batches).ravel()
        partition_id = TaskContext.get().partitionId()
        for chunk_id, start in enumerate(range(0, size, _SUM_CHUNK)):
            if (chunk := vector[start : start + _SUM_CHUNK]).any():
                yield pa.record_batch(
                    [[chunk_id], [partition_id], [_compress_vector(chunk)]],
                    arrow_schema,
                )

    def sum_chunks(group: pa.Table) -> pa.Table:
        group = group.sort_by("task")
        total = sum(_decompress_vector(chunk.as_py()) for chunk in group["sums"])
        return pa.table(
            [group["chunk"][:1], group["task"][:1], [_compress_vector(total)]],
            schema=arrow_schema,
        )

    chunks_df = map_batches(df, emit_chunks, schema).withColumn(
        "lane", expr(f"task div {_SUM_FAN_IN}")
    )
    partial_sums_df = chunks_df.groupBy("chunk", "lane").applyInArrow(
        sum_chunks, schema
    )
    total = np.zeros(size)
    for chunk_id, _, sums in (
        partial_sums_df.groupBy("chunk").applyInArrow(sum_chunks, schema).collect()
    ):
        total[chunk_id * _SUM_CHUNK : (chunk_id + 1) * _SUM_CHUNK] = _decompress_vector(
            sums
        )
    return total


def _compress_vector(vector: np.ndarray) -> bytes:
    # Byte-shuffle the values (group bytes by significance) so that small counts compress well.
    return zstandard.compress(
        vector.astype("<f8").view(np.uint8).reshape(-1, 8).T.tobytes(), 1
    )


def _decompress_vector(compressed: bytes) -> np.ndarray:
    return (
        np.frombuffer(zstandard.decompress(compressed), np.uint8)
        .reshape(8, -1)
        .T.copy()
        .view("<f8")
        .ravel()
    )
