"""Entry points for the what-if scenario jobs. Each job reads from a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from streetdues.plans.gold import checkpoint_inputs
from streetdues.plans.history import build_business_history
from streetdues.plans.inputs import load_closures, load_paid, load_silver, load_versions
from streetdues.policy import STANDARD, Period, Policy
from streetdues.scenarios import budget, hours, policies, rules
from streetdues.sources.feeds import COMPENSATION_POLICIES, OPENING_HOURS
from streetdues.sources.folders import Folder


def policy_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cost of each policy in the policy table."""
    scenarios = list(
        policies.read_scenarios(COMPENSATION_POLICIES.read(spark, data_dir))
    )
    overall_period = Period.spanning(scenario.policy.period for scenario in scenarios)
    return policies.cost_scenarios(
        checkpoint_inputs(load_silver(spark, data_dir, overall_period)), scenarios
    )


def pay_once_savings(
    spark: SparkSession, data_dir: str, policy: Policy = STANDARD
) -> DataFrame:
    """Compute the savings per business from paying each day once when closures overlap."""
    return rules.pay_once_savings(load_silver(spark, data_dir, policy.period), policy)


def lost_closure_periods(
    spark: SparkSession, data_dir: str, policy: Policy = STANDARD
) -> DataFrame:
    """Return the later closure periods that go unpaid when only one period per closure ID is kept."""
    return rules.lost_closure_periods(
        load_closures(spark, data_dir, policy.period), policy
    )


def corrected_business_compensation(
    spark: SparkSession, data_dir: str, policy: Policy = STANDARD
) -> DataFrame:
    """Compare payouts before and after correcting the four deviations from the written rules."""
    silver = checkpoint_inputs(load_silver(spark, data_dir, policy.period))
    return rules.compare_payouts(silver, policy.corrected(), policy)


def as_of_compensation(
    spark: SparkSession, data_dir: str, policy: Policy = STANDARD
) -> DataFrame:
    """Compute compensation using each business's street and area as of each closed day."""
    history_df = build_business_history(load_versions(spark, data_dir))
    return rules.as_of_compensation(
        history_df, load_closures(spark, data_dir, policy.period), policy
    )


def hours_prorated_compensation(
    spark: SparkSession, data_dir: str, policy: Policy = STANDARD
) -> DataFrame:
    """Prorate each payout by the opening hours lost to closures.

    If the data directory has no opening hours table, the default hours apply to every business.
    """
    if Folder(spark, OPENING_HOURS.location(data_dir)).exists():
        opening_hours_df = OPENING_HOURS.read(spark, data_dir)
    else:
        opening_hours_df = spark.createDataFrame([], OPENING_HOURS.schema).limit(0)
    return hours.prorated_compensation(
        load_silver(spark, data_dir, policy.period), opening_hours_df, policy
    )


def budget_rate(
    spark: SparkSession, data_dir: str, policy: Policy = STANDARD
) -> DataFrame:
    """Find the maximum affordable rates for budgets of 25, 50, 75 and 90 percent of the current cost."""
    return budget.find_max_affordable_rates(load_paid(spark, data_dir, policy), policy)
