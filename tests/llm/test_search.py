"""Tests for exact top-k search, using a brute-force reference implementation."""

from __future__ import annotations

import math
import random

import numpy as np
import pyarrow as pa
import pytest

from streetdues.llm.search import build_index, to_fixed_point, search_top_k
from streetdues.llm.vafile import TopKAccumulator, Segment, encode_segment
from tests.building import frame
from tests.comparing import assert_rows
from tests.llm.corpora import with_conflicting_columns

VECTORS_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(queries: list[tuple], rows: list[tuple], k: int) -> list[tuple]:
    results = []
    for query_id, query in queries:
        scores = (
            (sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in rows
            if vec_id != query_id
        )
        top_k = sorted(
            (-max(min(score, 2**63 - 1), -(2**63)), vec_id) for score, vec_id in scores
        )[:k]
        results += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(top_k, 1)
        ]
    return results


@pytest.mark.parametrize("spread", [1, 1_000, 2**40], ids=["ties", "usual", "overflow"])
def test_search_across_segments_and_blocks_matches_brute_force(spark, tmp_path, spread):
    rng = random.Random(spread)
    rows = [
        (vec_id, [rng.randint(-spread, spread) for _ in range(6)])
        for vec_id in range(-100, 1_400)
    ]
    rows += [
        rows[0],
        (2_000, [0] * 6),
        (2_050, []),
        (2_100, [spread] * 9),
        (2_101, [spread] * 2),
    ]
    invalid_rows = [(None, [spread] * 6), (3_000, None), (3_050, [spread, None])]
    vectors_df = with_conflicting_columns(
        frame(spark, VECTORS_SCHEMA, rows + invalid_rows)
    )
    build_index(vectors_df, str(tmp_path), segment_values=3_000)
    result_df = search_top_k(
        vectors_df.filter("vec_id % 50 = 0 OR vec_id IS NULL"),
        str(tmp_path),
        block_values=200,
    )
    assert_rows(
        result_df,
        brute_force_top_k([row for row in rows[1:] if row[0] % 50 == 0], rows, 10),
    )


@pytest.mark.parametrize(("indexed", "asked"), [(3, 3), (0, 3), (3, 0)])
def test_search_handles_empty_inputs_and_fewer_than_k_vectors(
    spark, tmp_path, indexed, asked
):
    rows = [(1, [1, 2]), (2, [-3, 1]), (3, [0, 5])]
    build_index(frame(spark, VECTORS_SCHEMA, rows[:indexed]), str(tmp_path))
    assert_rows(
        search_top_k(frame(spark, VECTORS_SCHEMA, rows[:asked]), str(tmp_path)),
        brute_force_top_k(rows[:asked], rows[:indexed], 10),
    )


def test_score_bounds_prune_most_page_reads():
    vectors = np.random.default_rng(1).normal(0, 300, (20_000, 32)).astype(np.int64)
    segment = Segment(pa.BufferReader(encode_segment(np.arange(20_000), vectors)))
    top_k = TopKAccumulator(10)
    segment.search(vectors[:1], [None], [top_k])
    assert (
        top_k.ids.tolist()
        == np.argsort(-vectors @ vectors[0], kind="stable")[:10].tolist()
    )
    assert segment.pages_read.mean() < 0.05


def test_fixed_point_rounds_down_and_returns_null_for_invalid_embeddings(spark):
    invalid_embeddings = [None, [1.0, None], [math.nan], [-math.inf]]
    input_df = frame(
        spark,
        "embedding array<float>",
        zip([[0.5, -0.0001, 0.0009], [], *invalid_embeddings]),
    )
    assert_rows(
        input_df.select(to_fixed_point("embedding")),
        [([512, -1, 0],), ([],), *[(None,)] * 4],
    )
