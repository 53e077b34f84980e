"""Geospatial jobs, each run on a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from streetdues.geo import districts, locations
from streetdues.plans.inputs import load_paid, load_paid_and_unpaid
from streetdues.policy import STANDARD, Policy


def compensation_grid(
    spark: SparkSession, data_dir: str, policy: Policy = STANDARD
) -> DataFrame:
    """Aggregate businesses and payouts per 250-metre grid cell, for a heat map."""
    return locations.compensation_grid(load_paid_and_unpaid(spark, data_dir, policy))


def nearby_unpaid_businesses(
    spark: SparkSession, data_dir: str, policy: Policy = STANDARD
) -> DataFrame:
    """List unpaid businesses that have a paid neighbour within 50 metres."""
    businesses = load_paid_and_unpaid(spark, data_dir, policy)
    return locations.nearby_unpaid_businesses(businesses)


def paid_business_clusters(
    spark: SparkSession, data_dir: str, policy: Policy = STANDARD
) -> DataFrame:
    """Cluster paid businesses into eight districts by location."""
    return districts.assign_districts(load_paid(spark, data_dir, policy))
