"""Build a distributed table of bit counts for every context in a corpus, and join events against it.

Rows hold packed arrays of ``keys`` and their ``values``, so Spark shuffles few rows and tasks work on whole
arrays. Distinct events are split into blocks of bounded size, and their measured count sets the number of
table shards. A block looks up each of its contexts only once, so frequent contexts do not become hot keys.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import monotonically_increasing_id

from streetdues.llm.arrays import (
    TokenizedTexts,
    lengths_to_offsets,
    row_sums,
    splitmix64,
)
from streetdues.llm.mixing import (
    HuffmanCode,
    ContextCode,
    CostLookupTable,
    Mixer,
    PathCode,
    extract_events,
    build_context_pairs,
    count_events,
)
from streetdues.llm.tasks import (
    Batches,
    map_batches,
    slice_batches,
    sum_partition_vectors,
    get_cached_model,
)
from streetdues.sources.scratch import (
    releasing_shuffles,
    releasing_work,
    materialize_with_cleanup,
)

_TEXT_BYTES_PER_SHARD = 8 << 20
_EVENTS_PER_BLOCK = 1 << 18
_PENDING_BYTES = 8 << 20
_N_MAGNITUDES = 256

_BLOCK_SCHEMA = "shard long, origin long, size long, keys binary, values binary"
_BLOCK_ARROW_SCHEMA = pa.schema(
    {
        "shard": pa.int64(),
        "origin": pa.int64(),
        "size": pa.int64(),
        "keys": pa.binary(),
        "values": pa.binary(),
    }
)
_COSTS_SCHEMA = "digest binary, n_bytes long, bits double"
_PENDING_SCHEMA = (
    f"{_BLOCK_SCHEMA}, places binary, texts array<struct<{_COSTS_SCHEMA}, n_rare long>>"
)

# By default Parquet first checks the row group size after 100 rows, but a packed row takes megabytes.
_LARGE_ROW_WRITE_OPTIONS = {"parquet.page.size.row.check.min": 1}


@dataclass(frozen=True)
class CountTable:
    """Counts of 0 and 1 bits for each of the ``n_slots`` observed (context, node) pairs."""

    code: HuffmanCode
    shards: DataFrame
    n_shards: int
    n_slots: int

    def collected(self) -> tuple[ContextCode, np.ndarray]:
        """Collect the whole table to the driver. The caller must check ``n_slots`` first."""
        return _build_context_index(self.code, self.shards.toArrow())

    def apply(
        self, blocks: DataFrame, func: Callable[..., pa.Table], schema: str
    ) -> DataFrame:
        """Apply ``func`` to each block's events, their frequencies, and the code and bit counts that cover them."""
        code, n_shards = self.code, self.n_shards

        def build_requests(batches: Batches) -> Batches:
            for block_id, events, _ in _iter_blocks(batches):
                pairs = np.unique(build_context_pairs(events), return_counts=True)[0]
                yield _partition_by_hash(
                    pairs >> 8,
                    n_shards,
                    pairs,
                    np.zeros(len(pairs), np.uint8),
                    block_id,
                )

        def look_up_counts(shard_requests: pa.Table, shard: pa.Table) -> pa.Table:
            context_index, counts = _build_context_index(code, shard)
            rows = shard_requests.to_pylist()
            for row in rows:
                pairs = _decompress_array(row["keys"], np.uint64)
                slots = context_index.slots(pairs, *code.spell(pairs)[:2])
                row.update(
                    shard=row["origin"],
                    values=_compress_array(counts.take(slots, axis=0)),
                )
            return pa.Table.from_pylist(rows, _BLOCK_ARROW_SCHEMA)

        def process_block(block: pa.Table, block_responses: pa.Table) -> pa.Table:
            pairs, counts = _decode_block_rows(block_responses, np.float32)
            return func(
                *_decode_block_rows(block, np.int64),
                PathCode.of(code, pairs),
                counts.reshape(-1, 2),
            )

        requests = _group_by_shard(
            map_batches(blocks, build_requests, _BLOCK_SCHEMA), n_shards
        )
        responses = requests.cogroup(
            _group_by_shard(self.shards, n_shards)
        ).applyInArrow(look_up_counts, _BLOCK_SCHEMA)
        n_blocks = max(1, blocks.count())
        return (
            _group_by_shard(blocks, n_blocks)
            .cogroup(_group_by_shard(responses, n_blocks))
            .applyInArrow(process_block, schema)
        )


def build_event_blocks(texts: DataFrame, n_bytes: int) -> DataFrame:
    """Count each distinct event in about ``n_bytes`` of ``text``, returning one block of events per row."""
    n_shards = 1 + n_bytes // _TEXT_BYTES_PER_SHARD

    def count_partition_events(batches: Batches) -> Batches:
        for events, frequencies in count_events(
            extract_events(TokenizedTexts.split(batch["text"]))[0]
            for batch in slice_batches(batches)
        ):
            yield _partition_by_hash(
                _get_context_suffixes(events),
                n_shards,
                events,
                frequencies.astype(np.int64),
            )

    return _merge_event_counts(
        map_batches(texts, count_partition_events, _BLOCK_SCHEMA), n_shards
    )


def count_contexts(blocks: DataFrame, code: HuffmanCode) -> CountTable:
    """Compute the bit counts for every context in the output of ``build_event_blocks``."""
    n_shards = 1 + 2 * _sum_block_sizes(blocks) // _EVENTS_PER_BLOCK

    def count_context_pairs(batches: Batches) -> Batches:
        for _, events, frequencies in _iter_blocks(batches):
            pairs = build_context_pairs(events)
            pairs, counts = _sum_by_key(pairs.ravel(), np.tile(frequencies, len(pairs)))
            yield _partition_by_hash(pairs >> 8, n_shards, pairs, counts)

    def merge_shard(shard_rows: pa.Table) -> pa.Table:
        pairs, frequencies = _sum_by_key(*_decode_block_rows(shard_rows, np.int64))
        lengths, nodes, bits = code.spell(pairs)
        keys, slots = np.unique(
            ContextCode.keys_of(pairs, lengths, nodes), return_inverse=True
        )
        counts = np.bincount(
            2 * slots + bits, np.repeat(frequencies, lengths), 2 * len(keys)
        )
        return pa.Table.from_pylist(
            [
                _encode_block_row(
                    shard_rows["shard"][0].as_py(), keys, counts.astype(np.float32)
                )
            ],
            _BLOCK_ARROW_SCHEMA,
        )

    groups = _group_by_shard(
        map_batches(blocks, count_context_pairs, _BLOCK_SCHEMA), n_shards
    )
    shards = materialize_large_rows(
        blocks.sparkSession, lambda: groups.applyInArrow(merge_shard, _BLOCK_SCHEMA)
    )
    return CountTable(code, shards, n_shards, _sum_block_sizes(shards))


def compute_text_costs(
    texts: DataFrame,
    table: CountTable,
    parameters: np.ndarray,
    event_blocks: DataFrame,
    limit: int,
) -> DataFrame:
    """Return the ``digest``, ``n_bytes`` and cost in ``bits`` for each (``digest``, ``text``) row.

    The costs of up to ``limit`` of the most frequent events in ``event_blocks`` are broadcast. The texts are
    scanned once, in chunks that each emit a block of their remaining events, which are resolved with a join.
    """
    spark = texts.sparkSession
    cache_key = uuid.uuid4()
    max_buffer_bytes = _PENDING_BYTES
    broadcast_costs = spark.sparkContext.broadcast(
        _compute_frequent_event_costs(table, parameters, event_blocks, limit)
    )

    def look_up_frequent_costs(batches: Batches) -> Batches:
        cost_lookup = get_cached_model(
            cache_key, lambda: CostLookupTable(*broadcast_costs.value)
        )
        buffer = []
        buffer_bytes = 0
        for batch in slice_batches(batches):
            events, offsets = extract_events(TokenizedTexts.split(batch["text"]))
            costs, miss_indices = cost_lookup.recall(events)
            columns = [
                np.diff(offsets),
                row_sums(costs, offsets, np.float64),
                np.diff(np.searchsorted(miss_indices, offsets)),
            ]
            # Copy the digests, because a view would keep the batch's texts in memory.
            digests = pa.concat_arrays([batch["digest"]])
            partial_sums = pa.StructArray.from_arrays(
                [digests, *columns], ["digest", "n_bytes", "bits", "n_rare"]
            )
            buffer.append((partial_sums, events.take(miss_indices)))
            if (
                buffer_bytes := buffer_bytes + partial_sums.nbytes + miss_indices.nbytes
            ) > max_buffer_bytes:
                yield _pending(buffer)
                buffer, buffer_bytes = [], 0
        if buffer:
            yield _pending(buffer)

    chunks = map_batches(texts, look_up_frequent_costs, _PENDING_SCHEMA).withColumn(
        "shard", monotonically_increasing_id()
    )
    pending_blocks = materialize_large_rows(spark, lambda: chunks)
    broadcast_costs.destroy()
    return _resolve_pending_costs(pending_blocks, table, parameters)


def materialize_large_rows(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Run ``materialize_with_cleanup`` with write options for large rows, and also remove its shuffle files."""
    with releasing_shuffles(spark):
        return materialize_with_cleanup(spark, compute, **_LARGE_ROW_WRITE_OPTIONS)


def _compute_frequent_event_costs(
    table: CountTable, parameters: np.ndarray, event_blocks: DataFrame, limit: int
) -> tuple[np.ndarray, ...]:
    """Return the events from ``_select_most_frequent_events`` and their costs, in ascending order of frequency."""

    def compute_costs(events, frequencies, code, counts) -> pa.Table:
        costs = Mixer(code, counts, parameters).costs(events).astype(np.float32)
        return pa.table(
            {"event": events.view(np.int64), "count": frequencies, "cost": costs}
        )

    schema = "event long, count long, cost float"
    with releasing_work():
        event_costs = materialize_large_rows(
            event_blocks.sparkSession,
            lambda: table.apply(
                _select_most_frequent_events(event_blocks, limit), compute_costs, schema
            ),
        ).toArrow()
    event_costs = event_costs.sort_by("count")
    return (
        event_costs["event"].to_numpy().view(np.uint64),
        event_costs["cost"].to_numpy(),
    )


def _select_most_frequent_events(blocks: DataFrame, limit: int) -> DataFrame:
    """Return blocks of the most frequent events, at most ``limit`` in total, selected by log-scale frequency bucket."""

    def bucketize(frequencies: np.ndarray) -> np.ndarray:
        return (4 * np.log2(frequencies)).astype(np.int64)

    def build_histogram(batches: Batches) -> np.ndarray:
        histograms = (
            np.bincount(bucketize(frequencies), minlength=_N_MAGNITUDES)
            for _, _, frequencies in _iter_blocks(batches)
        )
        return sum(histograms, np.zeros(_N_MAGNITUDES))

    cumulative_counts = sum_partition_vectors(blocks, build_histogram, _N_MAGNITUDES)[
        ::-1
    ].cumsum()
    min_bucket = np.count_nonzero(cumulative_counts > limit)
    n_shards = (
        1
        + int(cumulative_counts.max(where=cumulative_counts <= limit, initial=0))
        // _EVENTS_PER_BLOCK
    )

    def filter_frequent_events(batches: Batches) -> Batches:
        for _, events, frequencies in _iter_blocks(batches):
            is_frequent = bucketize(frequencies) >= min_bucket
            yield _partition_by_hash(
                _get_context_suffixes(events[is_frequent]),
                n_shards,
                events[is_frequent],
                frequencies[is_frequent],
            )

    return _merge_event_counts(
        map_batches(blocks, filter_frequent_events, _BLOCK_SCHEMA), n_shards
    )


def _pending(buffer: list[tuple[pa.StructArray, np.ndarray]]) -> pa.RecordBatch:
    """Build a block of distinct rare events, with partial sums in ``texts`` and each occurrence's index in ``places``."""
    partial_sums, rare_events = zip(*buffer)
    events, inverse_indices, frequencies = np.unique(
        np.concatenate(rare_events), return_inverse=True, return_counts=True
    )
    block = pa.RecordBatch.from_pylist(
        [_encode_block_row(0, events, frequencies)], _BLOCK_ARROW_SCHEMA
    )
    texts = pa.ListArray.from_arrays(
        [0, sum(map(len, partial_sums))], pa.concat_arrays(partial_sums)
    )
    return block.append_column(
        "places", [_compress_array(inverse_indices.astype(np.uint32))]
    ).append_column("texts", texts)


def _resolve_pending_costs(
    pending_blocks: DataFrame, table: CountTable, parameters: np.ndarray
) -> DataFrame:
    """Compute the cost of each distinct event in ``pending_blocks`` once, and add the costs to the per-text sums."""
    n_shards = 1 + _sum_block_sizes(pending_blocks) // (2 * _EVENTS_PER_BLOCK)

    def build_requests(batches: Batches) -> Batches:
        for block_id, events, frequencies in _iter_blocks(batches):
            yield _partition_by_hash(
                _get_context_suffixes(events), n_shards, events, frequencies, block_id
            )

    def compute_costs(events, frequencies, code, counts) -> pa.Table:
        costs = Mixer(code, counts, parameters).costs(events).astype(np.float32)
        return pa.table(
            _partition_by_hash(_get_context_suffixes(events), n_shards, events, costs)
        )

    def look_up_costs(shard_requests: pa.Table, shard: pa.Table) -> pa.Table:
        events, costs = _sum_by_key(*_decode_block_rows(shard, np.float32))
        rows = shard_requests.to_pylist()
        for row in rows:
            matched_costs = costs.take(
                np.searchsorted(events, _decompress_array(row["keys"], np.uint64))
            )
            # The block can recompute which keys it sent to each shard, so only the costs are shuffled back.
            row.update(
                _encode_block_row(
                    row["origin"], events[:0], matched_costs, row["shard"]
                )
            )
        return pa.Table.from_pylist(rows, _BLOCK_ARROW_SCHEMA)

    def add_rare_costs(block: pa.Table, block_responses: pa.Table) -> pa.Table:
        shard_ids = _assign_shards(
            _get_context_suffixes(_decode_block_rows(block, np.int64)[0]), n_shards
        )
        costs = np.empty(len(shard_ids), np.float32)
        costs[np.argsort(shard_ids, kind="stable")] = _decode_block_rows(
            block_responses.sort_by("origin"), np.float32
        )[1]
        costs = costs.take(_decompress_array(block["places"][0].as_py(), np.uint32))
        digests, n_bytes, bits, n_rare = block["texts"][0].values.flatten()
        rare_bits = row_sums(costs, lengths_to_offsets(n_rare.to_numpy()), np.float64)
        return pa.table(
            {"digest": digests, "n_bytes": n_bytes, "bits": bits.to_numpy() + rare_bits}
        )

    requests = map_batches(
        pending_blocks.select(_BLOCK_ARROW_SCHEMA.names), build_requests, _BLOCK_SCHEMA
    )
    event_costs = materialize_large_rows(
        pending_blocks.sparkSession,
        lambda: table.apply(
            _merge_event_counts(requests, n_shards), compute_costs, _BLOCK_SCHEMA
        ),
    )
    responses = (
        _group_by_shard(requests, n_shards)
        .cogroup(_group_by_shard(event_costs, n_shards))
        .applyInArrow(look_up_costs, _BLOCK_SCHEMA)
    )
    n_blocks = max(1, pending_blocks.count())
    groups = _group_by_shard(pending_blocks, n_blocks).cogroup(
        _group_by_shard(responses, n_blocks)
    )
    return groups.applyInArrow(add_rare_costs, _COSTS_SCHEMA)


def _merge_event_counts(partial_counts: DataFrame, n_shards: int) -> DataFrame:
    """Sum the event frequencies within each shard, and split the result into blocks."""
    block_size = _EVENTS_PER_BLOCK

    def merge_shard(shard_rows: pa.Table) -> pa.Table:
        events, frequencies = _sum_by_key(*_decode_block_rows(shard_rows, np.int64))
        shard = shard_rows["shard"][0].as_py()
        n_blocks = -(-len(events) // block_size)
        rows = [
            _encode_block_row(
                shard + i * n_shards, events[i::n_blocks], frequencies[i::n_blocks]
            )
            for i in range(n_blocks)
        ]
        return pa.Table.from_pylist(rows, _BLOCK_ARROW_SCHEMA)

    return materialize_large_rows(
        partial_counts.sparkSession,
        lambda: _group_by_shard(partial_counts, n_shards).applyInArrow(
            merge_shard, _BLOCK_SCHEMA
        ),
    )


def _group_by_shard(df: DataFrame, n_partitions: int):
    # Packed rows are slow to process for their size, so set the partition count explicitly rather than by data size.
    return df.repartition(n_partitions, "shard").groupBy("shard")


def _sum_block_sizes(blocks: DataFrame) -> int:
    return blocks.agg(F.sum("size")).first()[0] or 0


def _build_context_index(
    code: HuffmanCode, shards: pa.Table
) -> tuple[ContextCode, np.ndarray]:
    keys, counts = _decode_block_rows(shards, np.float32)
    order = np.argsort(keys, kind="stable")
    counts = np.concatenate(
        (counts.reshape(-1, 2).take(order, axis=0), np.zeros((1, 2), np.float32))
    )
    return ContextCode.of(code, keys.take(order)), counts


def _iter_blocks(batches: Batches) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    for batch in batches:
        for row_index, block_id in enumerate(batch["shard"].to_pylist()):
            yield block_id, *_decode_block_rows(batch.slice(row_index, 1), np.int64)


def _get_context_suffixes(events: np.ndarray) -> np.ndarray:
    # Co-locate events whose contexts end in the same four bytes, since they need mostly the same counts.
    return events >> 8 & np.uint64(0xFFFFFFFF)


def _assign_shards(by: np.ndarray, n_shards: int) -> np.ndarray:
    return ((splitmix64(by) >> 32) * np.uint64(n_shards) >> 32).astype(
        np.min_scalar_type(n_shards)
    )


def _partition_by_hash(
    by: np.ndarray, n_shards: int, keys: np.ndarray, values: np.ndarray, origin: int = 0
) -> pa.RecordBatch:
    """Hash-partition the keys and values on ``by``, returning one row per non-empty shard."""
    shard_ids = _assign_shards(by, n_shards)
    order = np.argsort(shard_ids, kind="stable")
    indices_by_shard = np.split(
        order, np.flatnonzero(np.diff(shard_ids.take(order))) + 1
    )
    rows = [
        _encode_block_row(
            int(shard_ids[indices[0]]), keys.take(indices), values.take(indices), origin
        )
        for indices in indices_by_shard
        if len(indices)
    ]
    return pa.RecordBatch.from_pylist(rows, _BLOCK_ARROW_SCHEMA)


def _sum_by_key(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys, kind="stable")
    keys = keys.take(order)
    group_starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    return keys.take(group_starts), np.add.reduceat(counts.take(order), group_starts)


def _encode_block_row(
    shard: int, keys: np.ndarray, values: np.ndarray, origin: int = 0
) -> dict:
    return {
        "shard": shard,
        "origin": origin,
        "size": len(keys),
        "keys": _compress_array(keys),
        "values": _compress_array(values),
    }


def _decode_block_rows(
    rows: pa.Table | pa.RecordBatch, value_dtype: type
) -> list[np.ndarray]:
    """Decompress and concatenate the keys and the values of all ``rows``."""
    return [
        np.concatenate(
            [
                np.zeros(0, dtype),
                *(_decompress_array(blob.as_py(), dtype) for blob in rows[column]),
            ]
        )
        for column, dtype in (("keys", np.uint64), ("values", value_dtype))
    ]


def _compress_array(array: np.ndarray) -> bytes:
    # Group bytes of equal significance (byte shuffle), so that sorted keys and small counts compress well.
    return zstandard.compress(
        array.ravel().view(np.uint8).reshape(-1, array.itemsize).T.tobytes(), 1
    )


def _decompress_array(compressed: bytes, kind: type) -> np.ndarray:
    byte_planes = np.frombuffer(zstandard.decompress(compressed), np.uint8).reshape(
        np.dtype(kind).itemsize, -1
    )
    return byte_planes.T.copy().view(kind).ravel()
