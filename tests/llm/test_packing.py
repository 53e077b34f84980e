"""Test sequence packing by comparing plans with best-fit packing and reconstructing the packed documents."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from streetdues.llm.complements import PieceInventory, pack_best_fit, plan_sequences
from streetdues.llm.packing import assemble_sequences, split_into_pieces, pack_pieces
from tests.building import frame
from tests.comparing import assert_rows, collect_rows
from tests.llm.corpora import with_conflicting_columns

PIECES_SCHEMA = "doc_id long, piece int, length long"
LENGTHS = st.lists(st.integers(1, 30), max_size=25)


def length_histogram(lengths, capacity: int = 30) -> np.ndarray:
    return np.bincount(np.array(lengths, np.int64), minlength=capacity + 1)


def count_sequences(plan) -> int:
    return sum(pattern.sequences for pattern in plan)


@given(LENGTHS, st.integers(1, 10**9))
def test_plan_assigns_each_piece_once_within_capacity(lengths, repeats):
    plan = plan_sequences(length_histogram(lengths) * repeats)
    assigned_counts = length_histogram([])
    for pieces, n_sequences in plan:
        assert n_sequences > 0 and 0 < sum(pieces.elements()) <= 30
        assigned_counts += length_histogram(list(pieces.elements())) * n_sequences
    assert (assigned_counts == length_histogram(lengths) * repeats).all()


@given(LENGTHS, st.integers(0, 30), st.integers(0, 5))
def test_inventory_finds_exact_complement_of_up_to_three_pieces(lengths, gap, n_used):
    inventory = PieceInventory(length_histogram(lengths))
    used_lengths = set(lengths[:n_used])
    for length in used_lengths:
        inventory.consume(Counter([length]))
    remaining = [length for length in lengths if length not in used_lengths]
    exact_fits = [
        sorted(parts)
        for size in range(4)
        for parts in combinations(remaining, size)
        if sum(parts) == gap
    ]
    actual = inventory.complement(gap, inventory.counts.copy())
    assert (
        sorted(actual) in exact_fits and len(actual) == len(exact_fits[0])
        if exact_fits
        else actual is None
    )


@given(LENGTHS)
def test_grouped_best_fit_matches_per_piece_best_fit(lengths):
    gaps: list[int] = []
    for length in sorted(lengths, reverse=True):
        gaps = sorted([*gaps, 30])
        gaps[next(i for i, gap in enumerate(gaps) if gap >= length)] -= length
    actual_gaps = [
        30 - sum(pieces.elements())
        for pieces, count in pack_best_fit(length_histogram(lengths))
        for _ in range(count)
    ]
    assert sorted(actual_gaps) == sorted(gap for gap in gaps if gap < 30)


def test_exact_complements_use_fewer_sequences_than_best_fit():
    counts = length_histogram([5, 4, 4, 3, 2, 2] * 100, 10)
    assert (
        count_sequences(plan_sequences(counts))
        == 200
        < count_sequences(pack_best_fit(length_histogram([5, 4, 4, 3, 2, 2], 10))) * 100
    )


@pytest.mark.parametrize("n_pieces", [1_000, 1_000_000])
def test_plan_is_near_optimal_for_realistic_lengths(n_pieces):
    lengths = (
        np.random.default_rng(1).lognormal(6.3, 1, n_pieces).astype(int) % 2048 + 1
    )
    assert count_sequences(
        plan_sequences(length_histogram(lengths, 2048))
    ) <= math.ceil(1.001 * lengths.sum() / 2048)


def test_packed_pieces_are_contiguous_and_reconstruct_documents(spark):
    rng = random.Random(1)
    doc_lengths = [
        0,
        1,
        15,
        16,
        17,
        32,
        5_000,
        *(rng.randint(1, 40) for _ in range(300)),
    ]
    rows = [
        (doc_id, rng.randbytes(4 * length)) for doc_id, length in enumerate(doc_lengths)
    ]
    rows += [rows[4], (None, rows[4][1]), (1, rows[2][1]), (2, None)]
    pieces_df = split_into_pieces(
        with_conflicting_columns(frame(spark, "doc_id long, ids binary", rows)), 16
    )
    packed_df = pack_pieces(with_conflicting_columns(pieces_df), 16)
    actual = collect_rows(
        packed_df,
        "sequence_id",
        "offset",
        "doc_id",
        "piece",
        "start",
        "length",
        "ids",
        "rank",
    )

    expected = []
    for doc_id, ids in rows:
        ends = range(len(ids or b"") // 4, 0, -16)[::-1]
        spans = enumerate(zip([0, *ends], ends))
        expected += [
            (doc_id, n, start, end - start, ids[4 * start : 4 * end], "mine")
            for n, (start, end) in spans
        ]
    assert_rows([row[2:] for row in actual], expected)

    sequences = defaultdict(bytes)
    for sequence_id, offset, *_, ids, _ in sorted(actual, key=lambda row: row[:2]):
        assert 4 * offset == len(sequences[sequence_id]) <= 4 * 16 - len(ids)
        sequences[sequence_id] += ids
    assert_rows(
        assemble_sequences(packed_df).select("sequence_id", "ids"),
        list(sequences.items()),
    )
    assert list(sequences) == list(range(len(sequences)))
    assert len(sequences) < 1.01 * sum(row[3] for row in expected) / 16


def test_packing_handles_empty_input_and_rejects_invalid_lengths(spark):
    assert pack_pieces(frame(spark, PIECES_SCHEMA, [])).isEmpty()
    with pytest.raises(ValueError, match="3 pieces"):
        pack_pieces(
            frame(
                spark, PIECES_SCHEMA, [(1, 0, length) for length in (None, 0, 5, 2_049)]
            )
        )
