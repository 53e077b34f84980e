"""Exact top-k inner product search over vector-approximation files (VA-files).

The index is a directory of size-bounded ``vafile`` segments plus ``index``, a Parquet manifest of their
names. A search distributes query blocks and groups of segment names across tasks, so indexed vectors are
never shuffled. Each task keeps a running top-k per query across segments, which lets it prune progressively
more vectors using only their approximations, and emits ``k`` rows per query. Query blocks and segment groups
are bounded in size, so a larger search adds tasks instead of making them longer.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    desc,
    explode,
    floor,
    forall,
    isnotnull,
    lit,
    pmod,
    sequence,
    size,
    transform,
    when,
)

from streetdues.llm import files
from streetdues.llm.arrays import split_by_size
from streetdues.llm.tasks import Batches, map_batches
from streetdues.llm.vafile import TopKAccumulator, Segment, encode_segment
from streetdues.operators.ranking import top_n_per_key
from streetdues.session import shuffle_partitions
from streetdues.sources.scratch import materialize_to_parquet
from streetdues.sources.shipping import distribute_package

SCALE = 1024
SEGMENT_VALUES = 1 << 21
QUERY_BLOCK_VALUES = 1 << 20

_BOUNDS_BATCH_SIZE = 1 << 20
_SEGMENTS_PER_GROUP = 64


def to_fixed_point(vector: Column | str, scale: int = SCALE) -> Column:
    """Quantize each component to ``floor(scale * x)`` as a long.

    Returns null if the vector is null or any component is null or non-finite.
    """
    doubles = transform(vector, lambda x: x.cast("double"))
    all_finite = forall(doubles, lambda x: F.abs(x) < math.inf)
    return when(all_finite, transform(doubles, lambda x: floor(scale * x)))


def build_index(
    vectors: DataFrame, location: str, segment_values: int = SEGMENT_VALUES
) -> None:
    """Build an index in a new directory from an integer ``vec_id`` column and an integer array ``vector`` column.

    Rows with a null id, vector or component are skipped. Rows are not deduplicated.
    """
    location = files.qualify_path(vectors.sparkSession, location)

    def write_segments(batches: Batches) -> Batches:
        for batch in batches:
            lengths = pc.list_value_length(batch["vector"]).to_numpy()
            for length in np.unique(lengths).tolist():
                same_length_rows = batch.filter(lengths == length)
                for chunk in split_by_size(
                    np.full(len(same_length_rows), length), segment_values
                ):
                    name = f"segments/{files.make_attempt_filename('.va')}"
                    rows = same_length_rows[chunk]
                    with files.create(location, name) as sink:
                        sink.write(
                            encode_segment(
                                rows["vec_id"].to_numpy(),
                                _to_matrix(rows["vector"], length),
                            )
                        )
                    yield pa.record_batch({"segment": [name]})

    map_batches(
        _filter_valid_vectors(vectors), write_segments, "segment string"
    ).write.parquet(f"{location}/index")


def search_top_k(
    queries: DataFrame,
    location: str,
    k: int = 10,
    exclude_self: bool = True,
    block_values: int = QUERY_BLOCK_VALUES,
) -> DataFrame:
    """Return the top ``k`` indexed rows by inner product for each ``vec_id`` and ``vector`` query.

    The result has ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score``. Ties are broken by smallest id.
    With ``exclude_self``, rows with the query's id are excluded. Queries with a null id, vector or component
    are skipped. Identical queries are deduplicated, and different queries with the same id share one ranking.
    The shorter of two vectors is zero-padded, and scores saturate at the 64-bit limits. The result is
    empty if there are no queries or no indexed rows. Other columns are ignored.
    """
    spark = queries.sparkSession
    location = files.qualify_path(spark, location)
    segments = spark.read.parquet(f"{location}/index")
    valid_queries = materialize_to_parquet(_filter_valid_vectors(queries).distinct())
    n_values = valid_queries.agg(F.sum(size("vector") + k)).first()[0] or 1
    n_blocks = math.ceil(n_values / block_values)
    n_segments = segments.count()
    min_segment_groups = min(
        n_segments, math.ceil(shuffle_partitions(spark) / n_blocks)
    )
    n_segment_groups = max(1, min_segment_groups, n_segments // _SEGMENTS_PER_GROUP)

    def search_segments(query_block: pa.Table, segment_group: pa.Table) -> pa.Table:
        ids = query_block["vec_id"].to_pylist()
        vectors = query_block["vector"].combine_chunks()
        excluded_ids = ids if exclude_self else [None] * len(ids)
        results = [TopKAccumulator(k) for _ in ids]
        for name in segment_group["segment"].to_pylist() if ids else []:
            with files.open_for_seeking(location, name) as source:
                segment = Segment(source)
                for chunk in split_by_size(
                    np.full(len(ids), len(segment.ids) + segment.dimensions),
                    _BOUNDS_BATCH_SIZE,
                ):
                    segment.search(
                        _to_matrix(vectors[chunk], segment.dimensions),
                        excluded_ids[chunk],
                        results[chunk],
                    )
        accumulators = [TopKAccumulator(k), *results]
        return pa.table(
            {
                "query_id": np.repeat(
                    np.array([0, *ids], np.int64),
                    [len(acc.ids) for acc in accumulators],
                ),
                "vec_id": np.concatenate([acc.ids for acc in accumulators]),
                "score": np.concatenate([acc.scores for acc in accumulators]),
            }
        )

    def repartition_and_group(
        df: DataFrame, block_id: Column, segment_group_id: Column
    ):
        bucketed = df.withColumn("block", block_id).withColumn(
            "shelf", segment_group_id
        )
        return bucketed.repartition(
            n_blocks * n_segment_groups, "block", "shelf"
        ).groupBy("block", "shelf")

    distribute_package(spark)
    query_blocks = repartition_and_group(
        valid_queries,
        _hash_bucket(n_blocks, "vec_id", "vector"),
        _explode_buckets(n_segment_groups),
    )
    segment_groups = repartition_and_group(
        segments, _explode_buckets(n_blocks), _hash_bucket(n_segment_groups, "segment")
    )
    candidates = query_blocks.cogroup(segment_groups).applyInArrow(
        search_segments, "query_id long, vec_id long, score long"
    )
    ranked = top_n_per_key(
        candidates, ["query_id"], [desc("score"), asc("vec_id")], k, "rank"
    )
    return ranked.select("query_id", "rank", "vec_id", "score")


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    df = vectors.select(col("vec_id").cast("long"), col("vector").cast("array<long>"))
    return df.filter(isnotnull("vec_id") & forall("vector", isnotnull))


def _hash_bucket(n_buckets: int, *columns: str) -> Column:
    return pmod(F.hash(*columns), lit(n_buckets))


def _explode_buckets(n_buckets: int) -> Column:
    return explode(sequence(lit(0), lit(n_buckets - 1)))


def _to_matrix(vectors: pa.Array, dimensions: int) -> np.ndarray:
    """Return a matrix with one row per vector, truncated or zero-padded to ``dimensions``."""
    matrix = np.zeros((len(vectors), dimensions), np.int64)
    if dimensions:
        has_value = (
            np.arange(dimensions) < pc.list_value_length(vectors).to_numpy()[:, None]
        )
        matrix[has_value] = pc.list_slice(vectors, 0, dimensions).flatten()
    return matrix
