"""Entry points for the street network jobs. Each reads its input from a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from streetdues.plans.inputs import load_closure_streets, load_closures, load_silver
from streetdues.policy import STANDARD, Policy
from streetdues.streets import durations, zones


def street_closure_spells(
    spark: SparkSession, data_dir: str, policy: Policy = STANDARD
) -> DataFrame:
    """List the spells of consecutive closed days for each street."""
    return durations.compute_closure_spells(
        load_closures(spark, data_dir, policy.period), policy
    )


def street_closed_hours(
    spark: SparkSession, data_dir: str, policy: Policy = STANDARD
) -> DataFrame:
    """Compute total closed hours and peak concurrent closures for each street."""
    return durations.compute_closed_hours(
        load_closures(spark, data_dir, policy.period), policy.period
    )


def frequent_closure_streets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the streets that account for at least 0.5% of street mentions in the closure feed."""
    return durations.find_frequent_streets(load_closure_streets(spark, data_dir))


def daily_closure_zones(
    spark: SparkSession, data_dir: str, policy: Policy = STANDARD
) -> DataFrame:
    """Find each day's connected zones of closed streets and count the affected businesses."""
    return zones.compute_daily_closure_zones(
        load_silver(spark, data_dir, policy.period), policy
    )
