"""Pack tokenized documents into training sequences without splitting documents that fit.

Only the histogram of piece lengths is collected to the driver. ``complements`` builds a packing plan
from it, and each piece is assigned a position in the plan by its rank among pieces of the same length.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    col,
    collect_list,
    concat,
    expr,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    when,
)

from streetdues.llm.arrays import lengths_to_offsets
from streetdues.llm.complements import PackingPattern, plan_sequences
from streetdues.llm.tokenizing import ID_TYPE
from streetdues.operators.ranking import add_row_numbers
from streetdues.sources.scratch import materialize_to_parquet

CAPACITY = 2048


def split_into_pieces(tokens: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Split rows of ``doc_id`` and ``ids`` into ``doc_id``, ``piece``, ``start``, ``length`` and ``ids``.

    A document of at most ``capacity`` tokens is one piece. Longer documents are split into full-length
    pieces, with the remainder first. Rows with null or empty ``ids`` produce no pieces.
    """
    bytes_per_id = ID_TYPE.itemsize
    n_ids = expr(f"length(ids) div {bytes_per_id}")

    def build_piece(end: Column, index: Column) -> Column:
        length = least(end, lit(capacity))
        ids = substring(
            "ids",
            ((end - length) * bytes_per_id + 1).cast("int"),
            (length * bytes_per_id).cast("int"),
        )
        return struct(
            index.alias("piece"),
            (end - length).alias("start"),
            length.alias("length"),
            ids.alias("ids"),
        )

    ends = sequence((n_ids - 1) % capacity + 1, n_ids, lit(capacity))
    return tokens.select(
        "doc_id", inline(when(n_ids > 0, transform(ends, build_piece)))
    )


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Assign a ``sequence_id`` and an ``offset`` within it to each row of ``doc_id``, ``piece`` and ``length``.

    Sequences are numbered from 0 and filled without gaps. Existing columns with those two names are
    overwritten; all others pass through. Pieces of equal length are assigned in ``doc_id`` order,
    nulls first, and each duplicate row gets its own position. A length that is null or outside
    1 to ``capacity`` raises ``ValueError``. Empty input returns no rows.
    """
    passthrough = pieces.drop("sequence_id", "offset")
    materialized = materialize_to_parquet(
        passthrough.select(
            struct("*").alias("piece"), monotonically_increasing_id().alias("row")
        )
    )
    keys = materialized.select("piece.length", "piece.doc_id", "piece.piece", "row")
    plan = plan_sequences(_compute_length_histogram(keys, capacity))
    ranked = add_row_numbers(keys, [col(name) for name in keys.columns], "rank")
    assignments = ranked.select(
        "row", _locate_piece(pieces.sparkSession, plan, col("rank") - 1).alias("place")
    )
    return materialized.join(assignments.hint("shuffle_hash"), "row").select(
        "piece.*", "place.*"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed pieces into one row per ``sequence_id``.

    ``ids`` is the full sequence. ``doc_ids`` and ``offsets`` mark where each piece begins, for
    masking attention between documents.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )


def _compute_length_histogram(pieces: DataFrame, capacity: int) -> np.ndarray:
    counts = np.zeros(capacity + 1, np.int64)
    valid_length = when(col("length").between(1, capacity), col("length"))
    for length, count in pieces.groupBy(valid_length).count().collect():
        if length is None:
            raise ValueError(f"{count} pieces have no length between 1 and {capacity}")
        counts[length] = count
    return counts


def _locate_piece(
    spark: SparkSession, plan: list[PackingPattern], rank: Column
) -> Column:
    """Map a piece's zero-based ``rank`` in length order to its sequence id and offset."""
    slots, first_sequence = [], 0
    for piece_counts, n_sequences in plan:
        offset = 0
        for length, n_pieces in piece_counts.items():
            slots.append(
                (length, first_sequence, offset, n_pieces, n_pieces * n_sequences)
            )
            offset += n_pieces * length
        first_sequence += n_sequences
    slot_table = np.array(sorted(slots), np.int64).reshape(-1, 5)
    broadcast_slots = spark.sparkContext.broadcast(
        (slot_table[:, :4], lengths_to_offsets(slot_table[:, 4]))
    )

    @arrow_udf("sequence_id long, offset long")
    def assign_positions(ranks: pa.Array) -> pa.Array:
        slots, first_ranks = broadcast_slots.value
        slot = np.searchsorted(first_ranks, ranks, "right") - 1
        length, first_sequence, offset, n_pieces = slots[slot].T
        sequence_index, piece_index = np.divmod(
            ranks.to_numpy() - first_ranks[slot], n_pieces
        )
        columns = [first_sequence + sequence_index, offset + piece_index * length]
        return pa.StructArray.from_arrays(columns, ["sequence_id", "offset"])

    return assign_positions(rank)
