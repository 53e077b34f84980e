"""Aggregate payouts by grid cell, and find unpaid businesses near paid ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    floor,
    isnotnull,
    when,
)

from streetdues.functions.money import is_positive_finite, sum_or_zero
from streetdues.operators.joins import salted_join
from streetdues.operators.proximity import find_neighbours_within
from streetdues.sources.scratch import materialize

CELL_METRES = 250.0
NEARBY_METRES = 50.0


def is_located() -> Column:
    """Return true for businesses with valid coordinates. The register uses (0, 0) for an unknown location."""
    return is_positive_finite(col("XCoordinate")) & is_positive_finite(
        col("YCoordinate")
    )


def compensation_grid(
    businesses: DataFrame, cell_metres: float = CELL_METRES
) -> DataFrame:
    """Aggregate paid and unpaid businesses per square grid cell. Those without valid coordinates share one row."""
    has_location = is_located()
    cell_columns = (
        when(has_location, floor(col(f"{axis}Coordinate") / cell_metres)).alias(
            f"Cell{axis}"
        )
        for axis in "XY"
    )
    return businesses.groupBy(*cell_columns).agg(
        count("*").alias("Businesses"),
        count_if("Paid").alias("PaidBusinesses"),
        count_distinct(when(col("Paid"), col("StreetName"))).alias("PaidStreets"),
        sum_or_zero("TotalCompensation").alias("TotalCompensation"),
    )


def nearby_unpaid_businesses(
    businesses: DataFrame, radius_metres: float = NEARBY_METRES
) -> DataFrame:
    """Return unpaid businesses within ``radius_metres`` of a paid one, with the paid neighbour count and the nearest."""
    located_df = materialize(
        businesses.filter(isnotnull("BusinessId") & is_located()).selectExpr(
            "BusinessId AS Id",
            "StreetName",
            "Paid",
            "XCoordinate AS X",
            "YCoordinate AS Y",
        )
    )
    unpaid_df = located_df.filter("NOT Paid")
    neighbours = find_neighbours_within(
        unpaid_df, located_df.filter("Paid"), radius_metres
    )
    return salted_join(unpaid_df, neighbours, ["X", "Y"], ["Id"]).selectExpr(
        "Id AS BusinessId",
        "StreetName",
        "Neighbours AS PaidNeighbours",
        "NearestId AS NearestBusinessId",
        "NearestDistance",
    )
