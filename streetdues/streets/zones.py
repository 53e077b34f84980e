"""Closure zones: connected components of streets linked by closures on the same day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from streetdues.functions.money import sum_or_zero
from streetdues.operators.components import connected_components
from streetdues.operators.intervals import explode_days
from streetdues.operators.joins import lookup
from streetdues.plans.calendars import PERIOD_DATES, closures_in_period
from streetdues.plans.gold import street_exposure
from streetdues.plans.silver import STREET_NAMES, SilverTables
from streetdues.policy import STANDARD, Policy


def compute_daily_closure_zones(
    silver: SilverTables, policy: Policy = STANDARD
) -> DataFrame:
    """Return street and business counts per day and zone, identifying each zone by its first street.

    A closure is an edge between its two streets on each day it is active. All closure phases are included.
    """
    edges_df = explode_days(
        closures_in_period(silver.closures, policy), *PERIOD_DATES, "ClosureDate"
    )
    components_df = connected_components(
        edges_df, *STREET_NAMES, graph_keys=["ClosureDate"]
    ).selectExpr("ClosureDate", "Node AS StreetName", "Component AS FirstStreet")
    return (
        lookup(
            components_df,
            street_exposure(silver.businesses, policy),
            ["StreetName"],
            "left",
        )
        .groupBy("ClosureDate", "FirstStreet")
        .agg(count("*").alias("Streets"), sum_or_zero("Businesses").alias("Businesses"))
    )
