"""Payout breakdowns by usage type, owner and street."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    grouping_id,
    isnotnull,
    lit,
    nullif,
    percentile_approx,
    when,
)

from streetdues.functions.money import is_positive_finite, positive_ratio, sum_or_zero
from streetdues.operators.ranking import top_n_per_key
from streetdues.plans.gold import payout_sort_order
from streetdues.policy import STANDARD, Policy

QUANTILES = {"P50": 0.5, "P90": 0.9, "P99": 0.99}

# A quantile's rank error is at most the group size divided by this value.
QUANTILE_ACCURACY = 1_000


def usage_rollup(businesses: DataFrame, policy: Policy = STANDARD) -> DataFrame:
    """Roll up paid and unpaid businesses by usage and licence flag, including savings from the cap."""
    excess = col("Area") * policy.rate - policy.cap
    is_capped = col("Paid") & is_positive_finite(col("Area")) & (excess > 0)
    measures = {
        "Businesses": F.count("*"),
        "PaidBusinesses": count_if("Paid"),
        "TotalCompensation": F.sum("TotalCompensation"),
        "CappedBusinesses": count_if(is_capped),
        "SavedByCap": F.sum(when(is_capped, col("CompensatedDays") * excess)),
    }
    group_cols = ["Usage", "RequiresLicense"]
    details = businesses.groupBy(*group_cols).agg(
        *(expr.alias(name) for name, expr in measures.items())
    )
    # A rollup of empty input has no grand total row, so add a placeholder row to guarantee one.
    placeholder_row = businesses.sparkSession.range(1, numPartitions=1).select()
    level = (
        when(grouping_id() == 0, "detail")
        .when(grouping_id() == 1, "usage")
        .otherwise("total")
    )
    return (
        details.unionByName(placeholder_row, allowMissingColumns=True)
        .rollup(*group_cols)
        .agg(
            level.alias("Level"), *(sum_or_zero(name).alias(name) for name in measures)
        )
        .select("Level", *group_cols, *measures)
        .filter("Businesses > 0 OR Level = 'total'")
    )


def payout_quantiles(payouts: DataFrame) -> DataFrame:
    """Estimate the median and upper payout percentiles per usage type using mergeable sketches."""
    quantiles = percentile_approx(
        "TotalCompensation", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return payouts.groupBy("Usage").agg(
        F.count("*").alias("Businesses"),
        *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
    )


def owner_statements(payouts: DataFrame) -> DataFrame:
    """Return one statement per owner id, using the most frequent owner name among its businesses.

    Businesses without an owner id are grouped into one statement with a null name. To avoid skew
    from large chains, each owner is pre-aggregated to one row per street and one per name.
    """
    owner_id = nullif("MainOwnerId", lit(""))
    owner_name = when(isnotnull(owner_id), nullif("MainOwnerName", lit("")))
    subtotals = (
        payouts.withColumns({"MainOwnerId": owner_id, "Name": owner_name})
        .groupingSets(
            [("MainOwnerId", "StreetName"), ("MainOwnerId", "Name")],
            "MainOwnerId",
            "StreetName",
            "Name",
        )
        .agg(
            F.count("*").alias("Count"),
            F.sum("CompensatedDays").alias("Days"),
            F.sum("TotalCompensation").alias("Total"),
        )
    )
    street_filter = "FILTER (WHERE StreetName IS NOT NULL)"
    return subtotals.groupBy("MainOwnerId").agg(
        F.expr(
            "min_by(Name, struct(-Count, Name)) FILTER (WHERE Name IS NOT NULL) AS MainOwnerName"
        ),
        F.expr(f"sum(Count) {street_filter} AS Businesses"),
        F.count("StreetName").alias("Streets"),
        F.expr(f"sum(Days) {street_filter} AS CompensatedBusinessDays"),
        F.expr(f"sum(Total) {street_filter} AS TotalCompensation"),
    )


def top_businesses_per_street(payouts: DataFrame, count: int = 3) -> DataFrame:
    """Return the ``count`` largest payouts on each street, with their share of the street's total."""
    top_payouts = top_n_per_key(
        payouts, ["StreetName"], payout_sort_order("BusinessId"), count, "Position"
    )
    street_totals = payouts.groupBy("StreetName").agg(
        F.sum("TotalCompensation").alias("StreetTotal")
    )
    return top_payouts.join(street_totals, "StreetName").select(
        "StreetName",
        "Position",
        "BusinessId",
        "Area",
        "TotalCompensation",
        positive_ratio("TotalCompensation", "StreetTotal").alias("StreetShare"),
    )
