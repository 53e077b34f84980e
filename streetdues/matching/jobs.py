"""Entry points for the street name matching jobs. Each runs on a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from streetdues.matching import aliases, names
from streetdues.plans.inputs import load_businesses, load_closure_streets, load_silver
from streetdues.policy import STANDARD, Policy


def unmatched_streets(
    spark: SparkSession, data_dir: str, policy: Policy = STANDARD
) -> DataFrame:
    """List street names that appear only in the closure calendars or only in the business register."""
    return names.unmatched_streets(load_silver(spark, data_dir, policy.period), policy)


def normalized_match_recovery(
    spark: SparkSession, data_dir: str, policy: Policy = STANDARD
) -> DataFrame:
    """List compensation missed because street names differ in case, hyphens or invisible characters."""
    return names.normalized_match_recovery(
        load_silver(spark, data_dir, policy.period), policy
    )


def street_name_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest corrections for likely street name typos in the business register."""
    closures = load_closure_streets(spark, data_dir)
    return names.street_name_suggestions(load_businesses(spark, data_dir), closures)


def street_alias_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the names in the closure feed that refer to the same street."""
    return aliases.street_alias_groups(load_closure_streets(spark, data_dir))


def street_code_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List streets that the closure feed records with another street's code."""
    return aliases.street_code_conflicts(load_closure_streets(spark, data_dir))
