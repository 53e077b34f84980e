"""Finance job entry points. Each job reads its input from a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from streetdues.finance import accruals, attribution, breakdowns, development
from streetdues.plans.gold import street_exposure
from streetdues.plans.inputs import (
    load_businesses,
    load_paid,
    load_paid_and_unpaid,
    load_silver,
)
from streetdues.plans.silver import SilverTables, clean_closures, prefilter_by_year
from streetdues.policy import STANDARD, Policy
from streetdues.sources.feeds import RAW_CLOSURES


def monthly_street_compensation(
    spark: SparkSession, data_dir: str, policy: Policy = STANDARD
) -> DataFrame:
    """Compute monthly compensation accruals per street."""
    return accruals.monthly_street_compensation(
        load_silver(spark, data_dir, policy.period), policy
    )


def daily_compensation_cost(
    spark: SparkSession, data_dir: str, policy: Policy = STANDARD
) -> DataFrame:
    """Compute the daily compensation cost and its 7-day moving average."""
    return accruals.daily_compensation_cost(
        load_silver(spark, data_dir, policy.period), policy
    )


def approx_monthly_reach(
    spark: SparkSession, data_dir: str, policy: Policy = STANDARD
) -> DataFrame:
    """Estimate distinct counts of paid businesses, owners and streets per month, quarter and year."""
    return accruals.approximate_reach(
        load_silver(spark, data_dir, policy.period), policy
    )


def usage_compensation_rollup(
    spark: SparkSession, data_dir: str, policy: Policy = STANDARD
) -> DataFrame:
    """Roll up compensation and savings from the cap by usage type."""
    businesses = load_paid_and_unpaid(spark, data_dir, policy)
    return breakdowns.usage_rollup(businesses, policy)


def approx_compensation_quantiles(
    spark: SparkSession, data_dir: str, policy: Policy = STANDARD
) -> DataFrame:
    """Estimate the median and upper payout percentiles per usage type."""
    return breakdowns.payout_quantiles(load_paid(spark, data_dir, policy))


def owner_statements(
    spark: SparkSession, data_dir: str, policy: Policy = STANDARD
) -> DataFrame:
    """Aggregate compensation by owner so that each owner receives a single payment."""
    return breakdowns.owner_statements(load_paid(spark, data_dir, policy))


def top_businesses_per_street(
    spark: SparkSession, data_dir: str, policy: Policy = STANDARD
) -> DataFrame:
    """List the three businesses with the highest compensation on each street."""
    return breakdowns.top_businesses_per_street(load_paid(spark, data_dir, policy))


def closure_cost_attribution(
    spark: SparkSession, data_dir: str, policy: Policy = STANDARD
) -> DataFrame:
    """Compute the compensation cost attributed to each closure."""
    return attribution.closure_cost_attribution(
        load_silver(spark, data_dir, policy.period), policy
    )


def closure_type_costs(
    spark: SparkSession, data_dir: str, policy: Policy = STANDARD
) -> DataFrame:
    """Attribute compensation costs to closure types so that each department can be billed."""
    return attribution.closure_type_costs(
        load_silver(spark, data_dir, policy.period), policy
    )


def street_daily_cost(
    spark: SparkSession, data_dir: str, policy: Policy = STANDARD
) -> DataFrame:
    """Compute the daily cost of closing each street to help planners assess closure requests."""
    exposure = street_exposure(load_businesses(spark, data_dir), policy)
    return exposure.filter("StreetName != ''").drop("AffectedBusinesses")


def cost_development(
    spark: SparkSession, data_dir: str, policy: Policy = STANDARD
) -> DataFrame:
    """Track reported cost by month to help size a reserve for late-arriving closures."""
    raw_closures = prefilter_by_year(RAW_CLOSURES.read(spark, data_dir), policy.period)
    silver = SilverTables(
        load_businesses(spark, data_dir),
        clean_closures(raw_closures, keep=["landed_at"]),
    )
    return development.cost_development(silver, policy)
