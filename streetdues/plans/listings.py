"""Intermediate pipeline results, for debugging where a row is changed or dropped. No tables are written."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from streetdues.operators.nested import explode_features, flatten_features
from streetdues.plans import calendars, gold, history, inputs, ledger, silver
from streetdues.policy import STANDARD, Policy
from streetdues.sources.scratch import materialize


def typed_closure_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all typed closure rows, before those with a missing street are dropped."""
    return silver.conform_closures(inputs.load_closure_lines(spark, data_dir))


def inverted_closures(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the cleaned closures that end before they start, across all years."""
    return silver.find_inverted_closures(inputs.load_closures(spark, data_dir))


def business_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every raw register record, flattened, with its position in the response."""
    return flatten_features(
        explode_features(inputs.load_documents(spark, data_dir)), ["Position"]
    )


def business_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all typed register records, before empty records are dropped."""
    return silver.parse_business_records(inputs.load_documents(spark, data_dir))


def business_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all non-empty typed register records, before deduplication to the latest version."""
    return inputs.load_versions(spark, data_dir)


def business_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the change history of each business's street, area, usage and owner."""
    return history.build_business_history(inputs.load_versions(spark, data_dir))


def closures_in_period(
    spark: SparkSession, data_dir: str, policy: Policy = STANDARD
) -> DataFrame:
    """List the full payable closure records, with dates clipped to the policy period."""
    return calendars.closures_in_period(
        inputs.load_closures(spark, data_dir, policy.period), policy
    )


def candidate_periods(
    spark: SparkSession, data_dir: str, policy: Policy = STANDARD
) -> DataFrame:
    """List each payable closure's date range once per street, before deduplication by closure ID."""
    return calendars.candidate_periods(
        inputs.load_closures(spark, data_dir, policy.period), policy
    )


def closure_street_periods(
    spark: SparkSession, data_dir: str, policy: Policy = STANDARD
) -> DataFrame:
    """List the payable date ranges per closure ID and street."""
    return calendars.select_payable_periods(
        inputs.load_closures(spark, data_dir, policy.period), policy
    )


def period_days(
    spark: SparkSession, data_dir: str, policy: Policy = STANDARD
) -> DataFrame:
    """List the active closures per street and day, to explain why a day was compensated."""
    return calendars.explode_period_days(
        inputs.load_closures(spark, data_dir, policy.period), policy
    )


def closed_street_days(
    spark: SparkSession, data_dir: str, policy: Policy = STANDARD
) -> DataFrame:
    """List each street's closed days, with the closure count per day."""
    return calendars.closed_street_days(
        inputs.load_closures(spark, data_dir, policy.period), policy
    )


def daily_ledger(
    spark: SparkSession, data_dir: str, policy: Policy = STANDARD
) -> DataFrame:
    """List each business's compensated days, for auditing totals."""
    return ledger.build_daily_ledger(
        inputs.load_silver(spark, data_dir, policy.period), policy
    )


def ledger_totals(
    spark: SparkSession, data_dir: str, policy: Policy = STANDARD
) -> DataFrame:
    """Aggregate the daily ledger by business, as a cross-check of the gold business table."""
    return ledger.aggregate_by_business(daily_ledger(spark, data_dir, policy), policy)


def businesses_by_compensation(
    spark: SparkSession, data_dir: str, policy: Policy = STANDARD
) -> DataFrame:
    """Rank all paid businesses by total compensation, descending."""
    totals = gold.business_compensation(
        inputs.load_silver(spark, data_dir, policy.period), policy
    )
    return gold.rank_businesses_by_compensation(materialize(totals))


def streets_by_compensation(
    spark: SparkSession, data_dir: str, policy: Policy = STANDARD
) -> DataFrame:
    """Rank all streets by total compensation, descending, with a running total."""
    totals = gold.street_compensation(
        inputs.load_silver(spark, data_dir, policy.period), policy
    )
    return gold.rank_streets_by_compensation(materialize(totals))
