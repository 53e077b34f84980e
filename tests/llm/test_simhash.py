"""Tests for SimHash fingerprints and clustering, using per-bit voting and all-pairs reference implementations."""

from __future__ import annotations

import random
from itertools import accumulate, combinations

import pytest
from xxhash import xxh64_intdigest

from streetdues.llm.simhash import (
    drop_near_duplicates,
    group_fingerprints,
    find_similarity_edges,
    find_near_duplicate_groups,
    build_neighbourhood_masks,
)
from tests.building import frame
from tests.comparing import assert_rows
from tests.llm.corpora import (
    tokenize_on_whitespace,
    documents,
    generate_text,
    with_edge_case_rows,
)

FINGERPRINTS_SCHEMA = "doc_id long, fingerprint long"


def to_signed_int64(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def reference_simhash(text: str | None) -> int:
    words = tokenize_on_whitespace(text)
    shingle_starts = range(max(len(words) - 2, min(len(words), 1)))
    hashes = [
        xxh64_intdigest(b" ".join(words[start : start + 3]), 42)
        for start in shingle_starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_clusters(
    fingerprints: list[tuple[int | None, int]], radius: int = 3
) -> list[tuple]:
    groups: list[list[tuple]] = []
    for row in fingerprints:
        matches = [
            group
            for group in groups
            if any((row[1] ^ bits).bit_count() <= radius for _, bits in group)
        ]
        groups = [group for group in groups if group not in matches] + [
            sum(matches, [row])
        ]
    labels = [
        min({doc_id for doc_id, _ in group} - {None}, default=None) for group in groups
    ]
    return [
        (doc_id, to_signed_int64(bits), label)
        for group, label in zip(groups, labels)
        for doc_id, bits in group
    ]


def test_near_duplicate_groups_match_brute_force(spark):
    originals = [generate_text(i, 400) for i in range(15)]
    edited = [
        f"{text.upper()}\t{generate_text(i, i)}" for i, text in enumerate(originals)
    ]
    rows = with_edge_case_rows(originals + edited)
    expected = reference_clusters(
        [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    )
    assert len({row[1] for row in expected}) > len({row[2] for row in expected}) + 3
    assert_rows(find_near_duplicate_groups(documents(spark, rows)), expected)


@pytest.mark.parametrize(
    ("radius", "wanted_bits", "n_masks"),
    [(3, 0, 1), (3, 16, 4), (3, 24, 10), (3, 30, 20), (1, 40, 3), (0, 64, 1)],
)
def test_at_least_one_mask_excludes_all_bit_flips_within_radius(
    radius, wanted_bits, n_masks
):
    masks = build_neighbourhood_masks(radius, wanted_bits)
    assert [mask.bit_count() for mask in masks] == [wanted_bits] * n_masks
    for flipped_bits in map(sum, combinations([1 << bit for bit in range(64)], radius)):
        assert not all(mask & flipped_bits for mask in masks)


# A neighbourhood_size of 1e-6 makes this small dataset use the masks of a very large corpus.
@pytest.mark.parametrize(
    ("radius", "neighbourhood_size", "tile_size"),
    [(3, 10**6, 99), (3, 40, 8), (0, 1, 8), (6, 99, 30), (3, 0.01, 8), (3, 1e-6, 8)],
)
def test_groups_are_independent_of_neighbourhood_and_tile_size(
    spark, radius, neighbourhood_size, tile_size
):
    rng = random.Random(radius)

    def flip_random_bits(bits: int, _: int) -> int:
        return bits ^ sum(
            1 << bit
            for bit in rng.sample(range(64), rng.choice([radius] * 3 + [1, radius + 1]))
        )

    starts = [0, 2**64 - 1, 2**63, *(rng.getrandbits(64) for _ in range(25))]
    chains = [
        bits
        for start in starts
        for bits in accumulate(range(20), flip_random_bits, initial=start)
    ]
    fingerprints = list(enumerate(rng.sample(chains, len(chains))))
    input_df = frame(
        spark,
        FINGERPRINTS_SCHEMA,
        [(doc_id, to_signed_int64(bits)) for doc_id, bits in fingerprints],
    )
    result_df = group_fingerprints(
        input_df, radius, neighbourhood_size=neighbourhood_size, tile_size=tile_size
    )
    assert_rows(result_df, reference_clusters(fingerprints, radius))


def test_edge_count_is_linear_in_dense_cluster_size(spark):
    cluster_df = frame(spark, "fingerprint long", zip(range(4_096)))
    assert 4_095 <= find_similarity_edges(cluster_df).count() <= 7 * 4_096


def test_deduplication_keeps_one_full_row_per_group(spark):
    text_a, text_b, text_c = (generate_text(i, 300) for i in range(3))
    expected = [(2, text_a), (2, text_b), (None, text_c), (4, None)]
    input_df = documents(
        spark,
        [
            (None, text_a),
            (3, text_a.upper()),
            (2, text_a),
            (None, text_c),
            (5, " "),
            *expected,
        ],
    )
    result_df = drop_near_duplicates(input_df)
    assert result_df.columns == input_df.columns
    assert_rows(result_df, documents(spark, expected))


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(documents(spark, [])).isEmpty()
