"""Near-duplicate detection with SimHash fingerprints (Charikar, 2002) and exact tiled comparison.

Distinct fingerprints are grouped into tiles by population count (popcount). Pairwise Hamming distances
between two tiles are computed with XOR and popcount. Tile pairs whose popcounts differ by more than the
radius cannot contain a match and are pruned.

To keep the work proportional to corpus size, tiles are built within neighbourhoods: buckets of fingerprints
with the same value under a bit mask. Matching fingerprints share a bucket for at least one mask (Manku, Jain
and Das Sarma, 2007). The mask width is chosen to limit each neighbourhood to thousands of fingerprints,
even in a corpus of hundreds of billions; it does not affect which fingerprints match.
"""

from __future__ import annotations

import math
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    pmod,
    posexplode,
    sequence,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from streetdues.llm.arrays import (
    TokenizedTexts,
    lengths_to_offsets,
    ragged_range,
    row_indices,
)
from streetdues.llm.selection import (
    select_distinct_by_identity,
    row_identity,
    exclude_by_identity,
)
from streetdues.llm.tasks import Batches, map_batches, of_text
from streetdues.operators.components import (
    connected_components,
    label_components_in_memory,
)
from streetdues.operators.joins import lookup, salted_join
from streetdues.session import shuffle_partitions
from streetdues.sources.scratch import materialize_to_parquet

SHINGLE_WORDS = 3
RADIUS = 3
SEED = 42
NEIGHBOURHOOD_SIZE = 1 << 14
TILE_SIZE = 1 << 11

_CELL_KEYS = ["mask", "masked", "population"]
_PAIR_BATCH_SIZE = 1 << 16


def compute_simhash(
    spark: SparkSession, text: Column | str = "text", shingle_words: int = SHINGLE_WORDS
) -> Column:
    """Return the 64-bit SimHash as a long: the bitwise majority of the XXH64 hashes of a text's word shingles.

    Words are split on ASCII whitespace and ASCII letters are lowercased. Text with fewer than ``shingle_words``
    words forms a single shingle. Null or blank text has fingerprint 0.
    """
    return of_text(
        spark,
        lambda texts: pa.array(_compute_fingerprints(texts, shingle_words)),
        "long",
        text,
    )


def find_near_duplicate_groups(
    documents: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each ``doc_id`` and ``text`` row.

    Fingerprints are connected if their Hamming distance is at most ``radius``, and ``component_id`` is the
    smallest id in the connected component. Texts without words are grouped together under fingerprint 0.
    Duplicate rows are preserved. Rows with null ids are included, but ``component_id`` is null only if every
    id in the group is null. Long texts are not truncated, and tied fingerprint bits are set to 0. Other
    columns are ignored, and empty input returns no rows.
    """
    simhash = compute_simhash(documents.sparkSession, "text", shingle_words)
    return group_fingerprints(
        materialize_to_parquet(
            documents.select("doc_id", simhash.alias("fingerprint"))
        ),
        radius,
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS
) -> DataFrame:
    """Keep only the row with the smallest id in each ``find_near_duplicate_groups`` group, preserving all columns.

    Null ids sort last. Ties on id are broken by text hash, and identical rows are deduplicated.
    """
    simhash = compute_simhash(documents.sparkSession, "text", shingle_words)
    fingerprints = materialize_to_parquet(
        documents.select(row_identity().alias("doc_id"), simhash.alias("fingerprint"))
    )
    identity_counts = (
        group_fingerprints(fingerprints, radius)
        .groupBy("doc_id", expr("doc_id <=> component_id AS stays"))
        .count()
    )
    duplicates = materialize_to_parquet(
        identity_counts.filter("count > 1 OR NOT stays")
    )
    unique_docs = exclude_by_identity(documents, duplicates.select("doc_id"))
    ids_to_dedupe = duplicates.filter("stays").select("doc_id")
    return (
        unique_docs
        if ids_to_dedupe.isEmpty()
        else unique_docs.union(select_distinct_by_identity(documents, ids_to_dedupe))
    )


def group_fingerprints(
    fingerprints: DataFrame, radius: int = RADIUS, **tiling_options: int
) -> DataFrame:
    """Add ``component_id`` to a materialized DataFrame of ``doc_id`` and ``fingerprint``.

    ``tiling_options`` are forwarded to ``find_similarity_edges``.
    """
    grouped = salted_join(
        fingerprints,
        _find_components(fingerprints, radius, **tiling_options),
        ["fingerprint"],
        ["doc_id"],
    )
    return grouped.select("doc_id", "fingerprint", "component_id")


def find_similarity_edges(
    distinct_fingerprints: DataFrame,
    radius: int = RADIUS,
    neighbourhood_size: int = NEIGHBOURHOOD_SIZE,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return ``one``, ``other`` edges with the same connected components as all fingerprint pairs within ``radius``.

    Each tile pair emits only a spanning forest of its edges, so its output is linear in the size of a dense
    near-duplicate cluster. The size parameters control partitioning and do not affect connectivity.
    """
    tiles = _build_tiles(distinct_fingerprints, radius, neighbourhood_size, tile_size)
    probe_tiles = tiles.select(
        "mask",
        "masked",
        explode(sequence("population", col("population") + radius)).alias("population"),
        struct("population", "part").alias("origin"),
        col("members").alias("visitors"),
    )
    tile_pairs = probe_tiles.join(tiles, _CELL_KEYS).filter(
        col("origin") <= struct("population", "part")
    )

    def compare_tiles(batches: Batches) -> Batches:
        for batch in batches:
            edges = [
                _find_spanning_edges(
                    left.values.to_numpy(), right.values.to_numpy(), radius
                )
                for left, right in zip(batch["visitors"], batch["members"])
            ]
            yield pa.record_batch(
                list(np.concatenate(edges, axis=1)), names=["one", "other"]
            )

    # Tile pairs are small but CPU-intensive, so balance partitions by row count rather than data size.
    repartitioned = tile_pairs.repartition(
        shuffle_partitions(distinct_fingerprints.sparkSession),
        *_CELL_KEYS,
        "part",
        "origin",
    )
    return map_batches(
        repartitioned.select("visitors", "members"),
        compare_tiles,
        "one long, other long",
    )


def build_neighbourhood_masks(radius: int, target_bits: int) -> list[int]:
    """Build masks of about ``target_bits`` bits such that flipping any ``radius`` bits leaves at least one unaffected.

    The 64 bits are split into bands, with one mask for each combination that omits ``radius`` bands. More bands
    allow wider masks but require more of them, so the band count is chosen to minimize comparisons.
    """

    def estimate_comparisons(n_bands: int) -> int:
        missing_bits = target_bits - (n_bands - radius) * (64 // n_bands)
        return math.comb(n_bands, radius) << max(0, missing_bits)

    n_bands = min(range(radius + 1, radius + 65), key=estimate_comparisons)
    band_width = 64 // n_bands
    band_subsets = combinations(range(n_bands), n_bands - radius)
    mask_positions = (
        [band * band_width + bit for band in bands for bit in range(band_width)]
        for bands in band_subsets
    )
    return sorted(
        {
            sum(1 << position for position in positions[:target_bits])
            for positions in mask_positions
        }
    )


def _find_components(
    fingerprints: DataFrame, radius: int, **tiling_options: int
) -> DataFrame:
    """Return the ``component_id`` of each distinct fingerprint."""
    nodes = materialize_to_parquet(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    components = connected_components(
        find_similarity_edges(nodes, radius, **tiling_options), "one", "other"
    )
    connected_nodes = materialize_to_parquet(
        nodes.join(components.withColumnRenamed("Node", "fingerprint"), "fingerprint")
    )
    component_ids = connected_nodes.groupBy("Component").agg(
        F.min("first_id").alias("component_id")
    )
    labelled_nodes = salted_join(
        connected_nodes, component_ids, ["Component"], ["fingerprint"]
    )
    return nodes.join(
        labelled_nodes.select("fingerprint", "component_id"), "fingerprint", "left"
    ).select("fingerprint", coalesce("component_id", "first_id").alias("component_id"))


def _build_tiles(
    distinct_fingerprints: DataFrame,
    radius: int,
    neighbourhood_size: int,
    tile_size: int,
) -> DataFrame:
    """Group fingerprints by neighbourhood and popcount, splitting oversized groups into multiple tiles."""
    target_bits = math.ceil(
        math.log2(max(1, distinct_fingerprints.count() / neighbourhood_size))
    )
    masks = (
        np.array(build_neighbourhood_masks(radius, target_bits), np.uint64)
        .view(np.int64)
        .tolist()
    )
    masked = array(*(col("fingerprint").bitwiseAND(mask) for mask in masks))
    bucketed = distinct_fingerprints.select(
        "fingerprint",
        bit_count("fingerprint").alias("population"),
        posexplode(masked).alias("mask", "masked"),
    )
    tile_counts = materialize_to_parquet(
        bucketed.groupBy(*_CELL_KEYS).agg(ceil(count("*") / tile_size).alias("parts"))
    )
    tile_index = pmod(xxhash64("fingerprint"), col("parts")).alias("part")
    return (
        lookup(bucketed, tile_counts, _CELL_KEYS)
        .groupBy(*_CELL_KEYS, tile_index)
        .agg(collect_list("fingerprint").alias("members"))
    )


def _find_spanning_edges(
    left: np.ndarray, right: np.ndarray, radius: int
) -> np.ndarray:
    """Compare two tiles and return a 2 x N array of edges from each fingerprint to the smallest in its component."""
    nodes, node_indices = np.unique(np.concatenate((left, right)), return_inverse=True)
    left, right = left.view(np.uint64), right.view(np.uint64)
    step = max(1, _PAIR_BATCH_SIZE // len(right))
    match_indices = [
        start * len(right)
        + np.flatnonzero(
            np.bitwise_count(left[start : start + step, None] ^ right) <= radius
        )
        for start in range(0, len(left), step)
    ]
    rows, columns = np.divmod(np.concatenate(match_indices), len(right))
    roots = nodes[
        label_components_in_memory(
            len(nodes), node_indices[rows], node_indices[len(left) + columns]
        )
    ]
    return np.stack((nodes, roots))[:, nodes != roots]


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    words = TokenizedTexts.split(texts)
    n_words = np.diff(words.of_text)
    shingle_sizes = np.minimum(n_words, shingle_words)
    n_shingles = np.where(n_words > 0, n_words - shingle_sizes + 1, 0)
    word_offsets = ragged_range(words.of_text[:-1], n_shingles)
    starts = words.bounds[word_offsets]
    ends = words.bounds[word_offsets + np.repeat(shingle_sizes, n_shingles)] - 1
    shingles = map(
        words.data.tobytes().__getitem__, map(slice, starts.tolist(), ends.tolist())
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, shingles, repeat(SEED)), "<u8", len(word_offsets)
    )

    # Count set bits one nibble at a time, using a per-text histogram of the 16 possible values.
    nibble_bits = (np.arange(16)[:, None] >> np.arange(4)) & 1
    bin_offsets, hashes = 16 * row_indices(lengths_to_offsets(n_shingles)), hashes.view(
        np.int64
    )
    bit_counts = [
        np.bincount(
            bin_offsets + ((hashes >> shift) & 15), minlength=16 * len(texts)
        ).reshape(-1, 16)
        @ nibble_bits
        for shift in range(0, 64, 4)
    ]
    majority_bits = 2 * np.hstack(bit_counts) > n_shingles[:, None]
    return np.packbits(majority_bits, axis=1, bitorder="little").view("<i8").ravel()
