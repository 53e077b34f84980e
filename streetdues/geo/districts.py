"""Cluster paid businesses into compact districts, so that each claims team covers one part of the city.

Implements k-means++ with DataFrame aggregations. Random numbers are derived from coordinate hashes and
sums use integer arithmetic, so the result depends only on the coordinates and not on partitioning.
"""

from __future__ import annotations

import math
from fractions import Fraction
from itertools import groupby

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    floor,
    greatest,
    inline,
    lit,
    log,
    log2,
    posexplode,
    shiftrightunsigned,
    struct,
    var_pop,
    xxhash64,
)

from streetdues.geo.locations import is_located
from streetdues.sources.scratch import materialize

NUM_DISTRICTS = 8

# Fitting converges once no centroid moves by more than this fraction of the RMS spread of all points.
_CONVERGENCE_TOLERANCE = 0.015
_MAX_ITERATIONS = 500
_SUMMED_BITS = 54
_COORDINATE_COLUMNS = ("XCoordinate", "YCoordinate")

Point = tuple[float, float]


def assign_districts(paid_df: DataFrame, n_districts: int = NUM_DISTRICTS) -> DataFrame:
    """Return each business that has valid coordinates with its k-means district number and centroid.

    Districts are numbered from west to east. There are fewer than requested only if there are fewer distinct points.
    """
    businesses = materialize(
        paid_df.filter(is_located()).select("BusinessId", *_COORDINATE_COLUMNS)
    )
    return _with_nearest_centroid(
        businesses, _fit_centroids(businesses, n_districts) or [(0.0, 0.0)]
    ).drop("Distance")


def _fit_centroids(businesses: DataFrame, n_clusters: int) -> list[Point]:
    tolerance, centroids = (
        _CONVERGENCE_TOLERANCE * _compute_rms_distance(businesses),
        [],
    )
    for _ in range(_MAX_ITERATIONS):
        # Sample the initial centroids, and reseed any whose cluster has become empty.
        while len(centroids) < n_clusters and (
            new_centroid := _sample_centroid(businesses, centroids)
        ):
            centroids = sorted([*centroids, new_centroid])
        means = _compute_cluster_means(businesses, centroids) if centroids else []
        if len(means) == len(centroids) and all(
            math.dist(*pair) <= tolerance for pair in zip(means, centroids)
        ):
            return centroids
        centroids = sorted(means)
    raise RuntimeError(f"k-means did not settle in {_MAX_ITERATIONS} iterations")


def _compute_rms_distance(businesses: DataFrame) -> float:
    """Return the RMS distance from the mean point. Coordinates are scaled so that squaring cannot overflow."""
    scale = businesses.agg(F.max(greatest(*_COORDINATE_COLUMNS))).first()[0] or 1.0
    return scale * math.sqrt(
        businesses.agg(
            sum(var_pop(col(axis) / scale) for axis in _COORDINATE_COLUMNS)
        ).first()[0]
        or 0
    )


def _sample_centroid(businesses: DataFrame, centroids: list[Point]) -> Point | None:
    """Sample a point weighted by squared distance to its nearest centroid. Return None if every point is a centroid."""
    candidates = (
        _with_nearest_centroid(businesses, centroids)
        if centroids
        else businesses.withColumn("Distance", lit(1.0))
    )
    uniform = (
        shiftrightunsigned(xxhash64(lit(len(centroids)), *_COORDINATE_COLUMNS), 12)
        + 0.5
    ) / 2.0**52
    gumbel_key = struct(2 * log("Distance") - log(-log(uniform)), *_COORDINATE_COLUMNS)
    sampled = candidates.filter("Distance > 0").agg(F.max(gumbel_key)).first()[0]
    return sampled and sampled[1:]


def _compute_cluster_means(
    businesses: DataFrame, centroids: list[Point]
) -> list[Point]:
    """Return the mean point of each non-empty cluster. Coordinates are summed in groups of similar magnitude."""
    scale = greatest(floor(log2("Value")) - _SUMMED_BITS, lit(-1000))
    partial_sums = (
        _with_nearest_centroid(businesses, centroids)
        .select(
            "Cluster", posexplode(array(*_COORDINATE_COLUMNS)).alias("Axis", "Value")
        )
        .groupBy("Cluster", "Axis", scale.alias("Scale"))
        .agg(
            F.sum(
                (col("Value") / F.pow(2, scale)).cast("long").cast("decimal(20)")
            ).alias("Total"),
            count("*"),
        )
    )

    def compute_mean(rows: list) -> float:
        total = sum(Fraction(row.Total) * Fraction(2) ** row.Scale for row in rows)
        return float(total / sum(row[-1] for row in rows))

    axis_means = [
        compute_mean(list(rows))
        for _, rows in groupby(sorted(partial_sums.collect()), key=lambda row: row[:2])
    ]
    return list(zip(axis_means[::2], axis_means[1::2]))


def _with_nearest_centroid(df: DataFrame, centroids: list[Point]) -> DataFrame:
    centroids_sql = ", ".join(f"struct({x!r}D AS x, {y!r}D AS y)" for x, y in centroids)
    nearest = expr(
        f"array_min(transform(array({centroids_sql}), (centre, number) -> struct("
        "hypot(XCoordinate - centre.x, YCoordinate - centre.y) AS Distance,"
        " number AS Cluster, centre.x AS CenterX, centre.y AS CenterY)))"
    )
    return df.select("*", inline(array(nearest)))
