"""Exact fixed-radius neighbour counts and nearest-neighbour search on planar coordinates.

Points with identical coordinates are merged first, and each probe is joined only to the grid cells
that its search circle overlaps. Sparse cells store their points directly. Dense cells store the
bounding boxes of their sixteen sub-cells, which in turn store points or boxes. A box is counted in
full if it is inside the circle and pruned if it is outside. It is expanded only if it crosses the
boundary or may contain the nearest point. Each probe-cell pair therefore matches at most
``max_points_per_cell`` rows, which avoids pairwise comparisons in dense areas.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    explode,
    expr,
    struct,
    when,
)

from streetdues.operators.joins import salted_join
from streetdues.session import run_concurrently
from streetdues.sources.scratch import materialize_to_parquet

MAX_POINTS_PER_CELL = 512

# Compare distances as integer millionths so that ties do not depend on floating-point error.
_DISTANCE_SCALE = 1_000_000
_CELL_SPLIT_FACTOR = 4
_CELL_COLUMNS = ["CellX", "CellY"]
_PROBE_COLUMNS = ["X", "Y"]


class _GridLevel(NamedTuple):
    """One level of the grid index. Points are stored as zero-size bounding boxes."""

    side: float
    boxes: DataFrame


def find_neighbours_within(
    probes: DataFrame,
    points: DataFrame,
    radius: float,
    max_points_per_cell: int = MAX_POINTS_PER_CELL,
) -> DataFrame:
    """Find the ``points`` (``Id``, ``X``, ``Y``) within ``radius`` of the ``probes`` (``X``, ``Y``).

    The result has one row per distinct probe position that has a neighbour: ``X``, ``Y``,
    ``Neighbours``, ``NearestId`` (ties are broken by lowest id) and ``NearestDistance``.
    Coordinates must be finite.
    """
    scaled_radius = round(radius * _DISTANCE_SCALE)
    padded_radius = (scaled_radius + 1) / _DISTANCE_SCALE
    # Power-of-two cell sizes keep cell corners exact at any depth and any coordinate.
    cell_size = 2.0 ** math.ceil(math.log2(2 * padded_radius))
    probe_cells, levels = run_concurrently(
        probes.sparkSession,
        lambda: materialize_to_parquet(
            _assign_probes_to_cells(probes, padded_radius, cell_size)
        ),
        lambda: list(_build_grid_levels(points, cell_size, max_points_per_cell)),
    )
    counts, nearest = run_concurrently(
        probes.sparkSession,
        lambda: _count_neighbours(probe_cells, levels, scaled_radius),
        lambda: _find_nearest(probe_cells, levels, scaled_radius),
    )
    return counts.join(nearest, _PROBE_COLUMNS)


def _build_grid_levels(
    points: DataFrame, cell_size: float, max_points_per_cell: int
) -> Iterator[_GridLevel]:
    """Yield progressively finer grid levels, subdividing dense cells until none exceeds its capacity."""
    point_boxes = materialize_to_parquet(
        points.groupBy("X", "Y")
        .agg(count("*").alias("Weight"), F.min("Id").alias("Id"))
        .selectExpr(
            "X AS West", "X AS East", "Y AS South", "Y AS North", "Weight", "Id"
        )
    )
    capacity = max_points_per_cell
    while True:
        indexed = _assign_boxes_to_cells(point_boxes, cell_size)
        dense_cells = (
            indexed.groupBy(*_CELL_COLUMNS).count().filter(col("count") > capacity)
        )
        if dense_cells.isEmpty():
            yield _GridLevel(cell_size, indexed)
            return
        dense_cells = materialize_to_parquet(dense_cells)
        sparse, dense = (
            salted_join(indexed, dense_cells, _CELL_COLUMNS, ["Id"], how)
            for how in ("left_anti", "left_semi")
        )
        point_boxes = materialize_to_parquet(dense)
        sub_cells = _assign_boxes_to_cells(
            _bounding_boxes(point_boxes, cell_size / _CELL_SPLIT_FACTOR), cell_size
        )
        yield _GridLevel(
            cell_size, materialize_to_parquet(sparse.unionByName(sub_cells))
        )
        # Use a lower capacity for finer cells, since a search circle's boundary crosses many of them.
        cell_size = cell_size / _CELL_SPLIT_FACTOR
        capacity = max(1, max_points_per_cell // 8)


def _bounding_boxes(point_boxes: DataFrame, cell_size: float) -> DataFrame:
    min_aggs = (F.min(name).alias(name) for name in ("West", "South", "Id"))
    max_aggs = (F.max(name).alias(name) for name in ("East", "North"))
    return (
        _assign_boxes_to_cells(point_boxes, cell_size)
        .groupBy(*_CELL_COLUMNS)
        .agg(*min_aggs, *max_aggs, F.sum("Weight").alias("Weight"))
    )


def _count_neighbours(
    probe_cells: DataFrame, levels: Sequence[_GridLevel], scaled_radius: int
) -> DataFrame:
    """Sum the weights of the boxes inside each search circle, expanding those that cross its boundary."""
    contained = []
    for level in levels:
        candidates = _join_candidate_boxes(probe_cells, level, scaled_radius)
        contained.append(candidates.filter(col("Far") <= scaled_radius))
        if level is not levels[-1]:
            probe_cells = materialize_to_parquet(
                _open(candidates.filter(col("Far") > scaled_radius), level)
            )
    return (
        reduce(DataFrame.unionByName, contained)
        .groupBy(*_PROBE_COLUMNS)
        .agg(F.sum("Weight").alias("Neighbours"))
    )


def _find_nearest(
    probe_cells: DataFrame, levels: Sequence[_GridLevel], scaled_radius: int
) -> DataFrame:
    """Find each probe's nearest point, pruning boxes whose minimum distance exceeds another's maximum."""
    resolved = []
    for level in levels[:-1]:
        upper_bound = F.min("Far").over(Window.partitionBy(*_PROBE_COLUMNS))
        candidates = materialize_to_parquet(
            _join_candidate_boxes(probe_cells, level, scaled_radius)
            .withColumn("Bound", upper_bound)
            .filter("Near <= Bound")
        )
        resolved.append(candidates.filter("Near = Far").drop("Bound"))
        probe_cells = _open(candidates.filter("Near < Far"), level)
    nearest = F.min(struct("Near", "Id"))
    return (
        reduce(
            DataFrame.unionByName,
            resolved,
            _join_candidate_boxes(probe_cells, levels[-1], scaled_radius),
        )
        .groupBy(*_PROBE_COLUMNS)
        .agg(
            nearest["Id"].alias("NearestId"),
            (nearest["Near"] / _DISTANCE_SCALE).alias("NearestDistance"),
        )
    )


def _assign_probes_to_cells(
    probes: DataFrame, padded_radius: float, cell_size: float
) -> DataFrame:
    """Pair each distinct probe with the one to four grid cells that cover its search circle."""
    probe_cells = probes.select(*_PROBE_COLUMNS).distinct()
    for cell_col, axis in zip(_CELL_COLUMNS, _PROBE_COLUMNS):
        corners = array(
            *(
                _snap_to_grid(col(axis) + offset, cell_size)
                for offset in (-padded_radius, padded_radius)
            )
        )
        probe_cells = probe_cells.withColumn(cell_col, explode(array_distinct(corners)))
    return probe_cells


def _join_candidate_boxes(
    probe_cells: DataFrame, level: _GridLevel, scaled_radius: int
) -> DataFrame:
    """Join probes to boxes within the radius, adding minimum (``Near``) and maximum (``Far``) distances.

    The hint forces a sort-merge join. Probe-cell rows compress so well that Spark would otherwise
    broadcast millions of them, leaving a dense area to the single task that holds its boxes.
    """
    min_distance = _scaled_distance(
        "greatest(West - X, X - East, 0)", "greatest(South - Y, Y - North, 0)"
    )
    max_distance = _scaled_distance(
        "greatest(X - West, East - X)", "greatest(Y - South, North - Y)"
    )
    return (
        salted_join(
            probe_cells, level.boxes.hint("merge"), _CELL_COLUMNS, _PROBE_COLUMNS
        )
        .select(
            *_PROBE_COLUMNS,
            "West",
            "South",
            "Weight",
            "Id",
            min_distance.alias("Near"),
            max_distance.alias("Far"),
        )
        .filter(col("Near") <= scaled_radius)
    )


def _open(candidates: DataFrame, level: _GridLevel) -> DataFrame:
    """Expand candidate boxes into probe-cell pairs for the next grid level."""
    return _assign_boxes_to_cells(candidates, level.side / _CELL_SPLIT_FACTOR).select(
        *_PROBE_COLUMNS, *_CELL_COLUMNS
    )


def _assign_boxes_to_cells(boxes: DataFrame, cell_size: float) -> DataFrame:
    return boxes.withColumns(
        {
            "CellX": _snap_to_grid(col("West"), cell_size),
            "CellY": _snap_to_grid(col("South"), cell_size),
        }
    )


def _snap_to_grid(coordinate: Column, cell_size: float) -> Column:
    """Round a coordinate down to a multiple of ``cell_size``, keeping it a double to avoid overflow."""
    remainder = coordinate % cell_size
    return coordinate - remainder - when(remainder < 0, cell_size).otherwise(0.0)


def _scaled_distance(dx: str, dy: str) -> Column:
    return expr(
        f"floor(sqrt(({dx}) * ({dx}) + ({dy}) * ({dy})) * {_DISTANCE_SCALE} + 0.5D)"
    )
