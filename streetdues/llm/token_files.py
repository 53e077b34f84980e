"""Read and write a tokenized corpus as compact binary files sorted by ascending ``doc_id``.

Token IDs are remapped to their corpus frequency rank, so the 256 most frequent take one byte each,
and the ranks are encoded with Stream VByte. The output directory contains:

- ``ranks.bin``: the rank-to-ID mapping, as little-endian unsigned 32-bit integers;
- ``shards/*.svb``: one file per document range, made up of independently decodable blocks;
- ``index``: a Parquet table with each block's file, byte range, document range and starting token offset.

Each block has a header (magic number, document count, data stream size, CRC-32 of the block body),
followed by a document table, the control stream and the data stream.
"""

from __future__ import annotations

import struct
import zlib
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from streetdues.llm import files, streamvbyte
from streetdues.llm.arrays import lengths_to_offsets, from_binary, to_binary
from streetdues.llm.tasks import (
    Batches,
    map_batches,
    slice_batches,
    sum_partition_vectors,
)
from streetdues.llm.tokenizing import ID_TYPE
from streetdues.operators.ranking import add_running_totals
from streetdues.session import num_partitions_for_size
from streetdues.sources.folders import Folder
from streetdues.sources.scratch import staged

BLOCK_BYTES = 1 << 20

_ESTIMATED_BYTES_PER_ID = 1.5
_MAGIC = b"SVB1"
_HEADER = struct.Struct("<4sIQI")
_ENTRY_DTYPE = np.dtype([("doc_id", "<i8"), ("n_tokens", "<u4"), ("id_is_null", "?")])
_INDEX_SCHEMA = pa.schema(
    {
        "shard": pa.int32(),
        "file": pa.string(),
        "offset": pa.int64(),
        "size": pa.int64(),
        "first_doc_id": pa.int64(),
        "last_doc_id": pa.int64(),
        "n_tokens": pa.int64(),
    }
)


def write_token_files(
    tokens_df: DataFrame, location: str, n_ids: int, block_bytes: int = BLOCK_BYTES
) -> None:
    """Write the output of ``tokenize`` (integer ``doc_id`` and ``ids``) to a new directory.

    Token IDs must be less than ``n_ids``. Frequency ties are broken by token ID. Null document IDs sort
    first, and rows with duplicate document IDs are all written, ordered by a hash of their token IDs.
    Null ``ids`` are treated as empty, and a document larger than ``block_bytes`` gets its own block.
    Other columns are ignored. Empty input produces an empty index.
    """
    folder = Folder(tokens_df.sparkSession, location)
    docs_df = tokens_df.select(
        col("doc_id").cast("long"), coalesce("ids", lit(b"")).alias("ids")
    )
    with staged(docs_df.withColumn("place", _range_partition_key())) as staged_df:
        frequencies = _count_token_frequencies(staged_df, n_ids)
        rank_to_id = np.argsort(-frequencies, kind="stable").astype(ID_TYPE)
        folder.create("ranks.bin", rank_to_id.tobytes())
        # Rows are encoded before the shuffle. Spark's range partitioner would encode them twice due to sampling.
        n_shards = num_partitions_for_size(
            tokens_df.sparkSession, int(_ESTIMATED_BYTES_PER_ID * frequencies.sum())
        )
        bounds = staged_df.approxQuantile(
            "place", [i / n_shards for i in range(1, n_shards + 1)], 0.1 / n_shards
        )
        partitioned_df = _encode_tokens(
            staged_df, rank_to_id, bounds[:-1]
        ).repartitionById(n_shards, "shard")
        sorted_df = partitioned_df.sortWithinPartitions(
            "doc_id", "place", "control", "data"
        )
        with staged(
            _write_shards(sorted_df, folder.location, block_bytes)
        ) as blocks_df:
            index_df = add_running_totals(
                blocks_df, [col("shard"), col("offset")], {"start": col("n_tokens")}
            )
            index_df.withColumn("start", expr("start - n_tokens")).write.parquet(
                f"{folder.location}/index"
            )


def read_token_files(spark: SparkSession, location: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    A corrupt block fails the job.
    """
    location = files.qualify_path(spark, location)

    def decode_blocks(batches: Batches) -> Batches:
        with files.open_for_seeking(location, "ranks.bin") as source:
            rank_to_id = np.frombuffer(source.read(), ID_TYPE)
        for block in chain.from_iterable(batch.to_pylist() for batch in batches):
            with files.open_for_seeking(location, block["file"]) as source:
                entries, ranks = _unpack_block(
                    source.read_at(block["size"], block["offset"])
                )
            offsets = lengths_to_offsets(entries["n_tokens"])
            yield pa.record_batch(
                {
                    "doc_id": pa.array(
                        entries["doc_id"].copy(), mask=entries["id_is_null"].copy()
                    ),
                    "start": block["start"] + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": to_binary(rank_to_id.take(ranks), offsets),
                }
            )

    index_df = spark.read.parquet(f"{location}/index")
    blocks_df = index_df.repartition(
        num_partitions_for_size(spark, index_df.agg(F.sum("size")).first()[0])
    )
    return map_batches(
        blocks_df, decode_blocks, "doc_id long, start long, n_tokens long, ids binary"
    )


def _count_token_frequencies(tokens_df: DataFrame, n_ids: int) -> np.ndarray:
    def count_partition_tokens(batches: Batches) -> np.ndarray:
        counts = np.zeros(n_ids, np.int64)
        for batch in slice_batches(batches, "ids"):
            counts += np.bincount(
                from_binary(batch["ids"], ID_TYPE)[0], minlength=n_ids
            )
        return counts

    return sum_partition_vectors(tokens_df.select("ids"), count_partition_tokens, n_ids)


def _range_partition_key() -> Column:
    """Build a key that is non-decreasing in ``doc_id``, salted with a token hash to spread duplicate IDs."""
    salt = xxhash64("ids") / 2.0**66
    return coalesce(col("doc_id") + salt, 2.0**64 * (salt - 1))


def _encode_tokens(
    tokens_df: DataFrame, rank_to_id: np.ndarray, shard_bounds: list[float]
) -> DataFrame:
    id_to_rank = np.argsort(rank_to_id).astype(ID_TYPE)

    def encode_partition(batches: Batches) -> Batches:
        for batch in slice_batches(batches, "ids"):
            ids, offsets = from_binary(batch["ids"], ID_TYPE)
            control, data = streamvbyte.encode(id_to_rank.take(ids), offsets)
            yield pa.record_batch(
                {
                    "shard": np.searchsorted(shard_bounds, batch["place"]).astype(
                        np.int32
                    ),
                    "doc_id": batch["doc_id"],
                    "place": batch["place"],
                    "n_tokens": np.diff(offsets),
                    "control": to_binary(*control),
                    "data": to_binary(*data),
                }
            )

    schema = "shard int, doc_id long, place double, n_tokens long, control binary, data binary"
    return map_batches(tokens_df, encode_partition, schema)


def _write_shards(sorted_df: DataFrame, location: str, block_bytes: int) -> DataFrame:
    """Write each partition to a shard file and return one index row per block."""

    def write_partition(batches: Batches) -> Batches:
        blocks = slice_batches(batches, "data", block_bytes)
        if (first_block := next(blocks, None)) is None:
            return
        shard = TaskContext.get().partitionId()
        path = f"shards/{files.make_attempt_filename('.svb')}"
        index_rows, offset = [], 0
        with files.create(location, path) as sink:
            for block in chain([first_block], blocks):
                size, doc_ids = sink.write(_pack_block(block)), block["doc_id"]
                n_tokens = block["n_tokens"].sum().as_py()
                index_rows.append(
                    (
                        shard,
                        path,
                        offset,
                        size,
                        doc_ids[0].as_py(),
                        doc_ids[-1].as_py(),
                        n_tokens,
                    )
                )
                offset += size
        yield pa.record_batch(list(zip(*index_rows)), _INDEX_SCHEMA)

    return map_batches(sorted_df, write_partition, from_arrow_schema(_INDEX_SCHEMA))


def _pack_block(documents: pa.RecordBatch) -> bytes:
    entries = np.empty(len(documents), _ENTRY_DTYPE)
    entries["doc_id"] = documents["doc_id"].fill_null(0)
    entries["n_tokens"] = documents["n_tokens"]
    entries["id_is_null"] = documents["doc_id"].is_null()
    control = from_binary(documents["control"])[0]
    data = from_binary(documents["data"])[0]
    body = b"".join((entries.tobytes(), control.data, data.data))
    return _HEADER.pack(_MAGIC, len(entries), len(data), zlib.crc32(body)) + body


def _unpack_block(block: bytes) -> tuple[np.ndarray, np.ndarray]:
    magic, n_documents, data_size, checksum = _HEADER.unpack_from(block)
    body = np.frombuffer(block, np.uint8, offset=_HEADER.size)
    if magic != _MAGIC or zlib.crc32(body) != checksum:
        raise ValueError("a block of a token file is damaged")
    table, control, data = np.split(
        body, [n_documents * _ENTRY_DTYPE.itemsize, len(body) - data_size]
    )
    entries = table.view(_ENTRY_DTYPE)
    return entries, streamvbyte.decode(
        control, data, entries["n_tokens"].astype(np.int64)
    )
