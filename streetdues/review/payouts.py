"""Rule-based payout checks and audit sampling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    count,
    date_sub,
    expr,
    isnotnull,
    isnull,
    when,
)

from streetdues.functions.daysets import DaySets
from streetdues.functions.money import is_null_or_nan, round_to_cents
from streetdues.operators.ranking import add_running_totals
from streetdues.policy import STANDARD, Policy

SAMPLE_INTERVAL = 10_000_000


def find_payout_exceptions(
    payouts_df: DataFrame, policy: Policy = STANDARD
) -> DataFrame:
    """Return one row per payout and exception reason, with the affected days and amount."""
    area = col("Area")
    compensated_days = col("CompensatedDays")
    days_before_establishment = DaySets(policy.period).count_between(
        "Calendar", policy.period.first_day, "Eve"
    )
    days_by_reason = {
        "null_id": when(isnull("BusinessId"), compensated_days),
        "unknown_area": when(is_null_or_nan(area), compensated_days),
        "zero_area": when(area == 0, compensated_days),
        "negative_area": when(area < 0, compensated_days),
        "before_establishment": when(isnotnull("Eve"), days_before_establishment),
    }
    return (
        payouts_df.withColumn("Eve", date_sub("EstablishmentDate", 1))
        .withColumns(days_by_reason)
        .unpivot(
            ["BusinessId", "StreetName", "DailyCompensation"],
            list(days_by_reason),
            "Reason",
            "Days",
        )
        .filter("Days > 0")
        .selectExpr(
            "BusinessId",
            "Reason",
            "StreetName",
            "Days",
            "Days * DailyCompensation AS Amount",
        )
    )


def find_duplicate_payout_candidates(payouts_df: DataFrame) -> DataFrame:
    """Find owners paid for multiple businesses at one address, with the amount in excess of the largest payout."""
    total = F.sum("TotalCompensation")
    return (
        payouts_df.filter("MainOwnerId != '' AND HouseNumber != ''")
        .groupBy("MainOwnerId", "StreetName", "HouseNumber")
        .agg(
            count("*").alias("Businesses"),
            F.min("BusinessId").alias("FirstBusinessId"),
            total.alias("TotalCompensation"),
            round_to_cents(total - F.max("TotalCompensation")).alias(
                "ExcessCompensation"
            ),
        )
        .filter("Businesses > 1")
    )


def draw_monetary_unit_sample(
    payouts_df: DataFrame,
    interval: int = SAMPLE_INTERVAL,
    start_point: int = SAMPLE_INTERVAL // 2,
) -> DataFrame:
    """Sample positive payouts at fixed intervals of their running total, ordered by business ID.

    Selection probability is proportional to size, and payouts of at least ``interval`` are always
    selected. The sample is deterministic for a given input.
    """
    if not 0 < start_point <= interval:
        raise ValueError("the first point must lie within the first interval")

    def count_points_up_to(amount_expr: str) -> Column:
        return expr(f"({amount_expr} + {interval - start_point}) div {interval}")

    amounts_df = payouts_df.filter("TotalCompensation >= 0.5").selectExpr(
        "BusinessId", "StreetName", "bigint(round(TotalCompensation)) AS Amount"
    )
    order_by = [asc_nulls_first("BusinessId")]
    return (
        add_running_totals(amounts_df, order_by, {"RunningAmount": col("Amount")})
        .withColumn(
            "Hits",
            count_points_up_to("RunningAmount")
            - count_points_up_to("RunningAmount - Amount"),
        )
        .filter("Hits > 0")
    )
