"""Find the maximum affordable rate per square metre under a reduced budget."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, desc, explode, least, lit, max_by

from streetdues.functions.money import is_positive_finite
from streetdues.policy import STANDARD, Policy

BUDGET_PERCENTS = (25, 50, 75, 90)

_CENTS_PER_UNIT = 100
# Allow for floating-point error so that a cost equal to the budget is not rejected.
_TOLERANCE_FACTOR = 1 + 1e-12


def find_max_affordable_rates(
    payouts_df: DataFrame,
    policy: Policy = STANDARD,
    budget_percents: Sequence[int] = BUDGET_PERCENTS,
) -> DataFrame:
    """Return the highest rate, in whole cents, within each budget, given as a percentage of current cost.

    Only businesses with a positive, finite area are included, as the others do not respond to the rate.

    An iterative search would scan the data once per candidate rate. However, cost is piecewise
    linear: ``days * area * rate`` until a business reaches the cap, then ``days * cap``. A single
    pass therefore aggregates businesses by that breakpoint, and running sums over one row per cent
    give the cost at every rate.
    """
    max_rate_cents = round(policy.rate * _CENTS_PER_UNIT)
    breakpoint_cents = ceil(
        least(policy.cap * _CENTS_PER_UNIT / col("Area"), lit(max_rate_cents + 1.0))
    )
    businesses_df = payouts_df.filter(is_positive_finite(col("Area"))).select(
        breakpoint_cents.alias("Cents"),
        col("CompensatedDays").alias("Days"),
        (
            col("CompensatedDays") * least("Area", lit(policy.cap * _CENTS_PER_UNIT))
        ).alias("AreaDays"),
    )
    rate_grid_df = payouts_df.sparkSession.range(
        max_rate_cents + 1, numPartitions=1
    ).selectExpr("id", "0", "0")
    rate_totals_df = (
        businesses_df.union(rate_grid_df)
        .groupBy("Cents")
        .agg(F.sum("Days").alias("Days"), F.sum("AreaDays").alias("AreaDays"))
        .withColumn("BudgetPercent", explode(lit(list(budget_percents))))
    )

    budget_window = Window.partitionBy("BudgetPercent")
    capped_window = budget_window.orderBy("Cents").rowsBetween(
        Window.unboundedPreceding, 0
    )
    uncapped_window = budget_window.orderBy(desc("Cents")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    rate = col("Cents") / _CENTS_PER_UNIT
    capped_cost = F.sum("Days").over(capped_window) * float(policy.cap)
    uncapped_cost = coalesce(F.sum("AreaDays").over(uncapped_window), lit(0)) * rate
    return (
        rate_totals_df.withColumns({"Rate": rate, "Cost": capped_cost + uncapped_cost})
        .filter(col("Cents") <= max_rate_cents)
        .withColumn(
            "Budget", F.max("Cost").over(budget_window) * col("BudgetPercent") / 100
        )
        .filter(col("Cost") <= col("Budget") * _TOLERANCE_FACTOR)
        .groupBy("BudgetPercent", "Budget")
        .agg(F.max("Rate").alias("Rate"), max_by("Cost", "Rate").alias("Cost"))
    )
