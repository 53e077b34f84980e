"""Payout review jobs that read their inputs from a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from streetdues.matching.names import normalize_name
from streetdues.plans.history import build_business_history
from streetdues.plans.inputs import load_paid, load_versions
from streetdues.policy import STANDARD, Policy
from streetdues.review import anomalies, payouts


def payout_exceptions(
    spark: SparkSession, data_dir: str, policy: Policy = STANDARD
) -> DataFrame:
    """Flag payouts with a missing business ID, an invalid area, or days before the establishment date."""
    return payouts.find_payout_exceptions(load_paid(spark, data_dir, policy), policy)


def duplicate_payout_candidates(
    spark: SparkSession, data_dir: str, policy: Policy = STANDARD
) -> DataFrame:
    """Find premises with possible duplicate registrations, and therefore duplicate payouts."""
    return payouts.find_duplicate_payout_candidates(load_paid(spark, data_dir, policy))


def payout_audit_sample(
    spark: SparkSession, data_dir: str, policy: Policy = STANDARD
) -> DataFrame:
    """Draw a monetary unit sample of payouts for audit, with a sampling interval of ten million."""
    return payouts.draw_monetary_unit_sample(load_paid(spark, data_dir, policy))


def payout_anomaly_scores(
    spark: SparkSession, data_dir: str, policy: Policy = STANDARD
) -> DataFrame:
    """Score each payout for anomalies in area, moves and owner changes.

    Street names are normalized so that spelling differences between versions do not count as moves.
    """
    versions_df = load_versions(spark, data_dir).withColumn(
        "StreetName", normalize_name("StreetName")
    )
    payouts_df = load_paid(spark, data_dir, policy)
    return anomalies.compute_anomaly_scores(
        payouts_df, build_business_history(versions_df)
    )
