"""Compensation accruals over time.

These reports are equivalent to aggregating the daily ledger, but avoid building it. A street's cost
is the same on every closed day, so one row per street with its closure calendar is enough.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    date_add,
    date_format,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    min_by,
    nullif,
)

from streetdues.functions.daysets import DaySets
from streetdues.functions.money import sum_or_zero
from streetdues.functions.utc import date_literal, quarter_name
from streetdues.plans.calendars import build_street_calendars
from streetdues.plans.gold import paid_businesses, street_exposure
from streetdues.plans.silver import SilverTables
from streetdues.policy import STANDARD, Period, Policy

MOVING_AVERAGE_DAYS = 7

# HyperLogLog sketches with 2**14 registers have a standard error of 0.8 percent.
SKETCH_BITS = 14


def monthly_street_compensation(
    silver: SilverTables, policy: Policy = STANDARD
) -> DataFrame:
    """Return each street's monthly and cumulative compensation for the months in which it was closed."""
    monthly_totals = (
        build_street_calendars(silver.closures, policy)
        .join(street_exposure(silver.businesses, policy), "StreetName")
        .transform(_explode_closed_months, policy.period)
        .selectExpr(
            "StreetName",
            "Month",
            "Days AS ClosedDays",
            "Days * Businesses AS CompensatedBusinessDays",
            "Days * DailyCost AS Compensation",
        )
    )
    cumulative_window = Window.partitionBy("StreetName").orderBy("Month")
    return monthly_totals.withColumn(
        "YearToDate", F.sum("Compensation").over(cumulative_window)
    )


def daily_compensation_cost(
    silver: SilverTables, policy: Policy = STANDARD
) -> DataFrame:
    """Return closed streets, paid businesses and cost per day, with a 7-day moving average of the cost."""
    period = policy.period
    street_days = (
        build_street_calendars(silver.closures, policy)
        .join(street_exposure(silver.businesses, policy), "StreetName", "left")
        .withColumn("ClosureDate", explode(DaySets(period).dates("Calendar")))
    )
    date_spine = silver.closures.sparkSession.range(
        period.days, numPartitions=1
    ).select(
        date_add(date_literal(period.first_day), col("id").cast("int")).alias(
            "ClosureDate"
        )
    )
    daily_totals = (
        street_days.unionByName(date_spine, allowMissingColumns=True)
        .groupBy("ClosureDate")
        .agg(
            count("StreetName").alias("ClosedStreets"),
            sum_or_zero("Businesses").alias("PaidBusinesses"),
            sum_or_zero("DailyCost").alias("Cost"),
        )
    )
    # Replicate each day's row for every date whose moving average includes it.
    exploded_days = daily_totals.withColumn(
        "Age", explode(lit(list(range(MOVING_AVERAGE_DAYS))))
    )
    same_day_aggs = (
        min_by(name, "Age").alias(name)
        for name in ("ClosedStreets", "PaidBusinesses", "Cost")
    )
    return (
        exploded_days.groupBy(date_add("ClosureDate", "Age").alias("ClosureDate"))
        .agg(*same_day_aggs, avg("Cost").alias("WeekAverageCost"))
        .filter(col("ClosureDate") <= date_literal(period.last_day))
    )


def approximate_reach(silver: SilverTables, policy: Policy = STANDARD) -> DataFrame:
    """Return paid business days and approximate distinct counts of paid businesses, owners and streets.

    The result has one row per month, quarter and year. Distinct counts use monthly HyperLogLog
    sketches, which are merged for longer periods to avoid shuffling individual ids.
    """
    distinct_cols = {
        "Businesses": col("BusinessId"),
        "Owners": nullif("MainOwnerId", lit("")),
        "Streets": col("StreetName"),
    }
    monthly_sketches = (
        _explode_closed_months(paid_businesses(silver, policy), policy.period)
        .groupBy("Month")
        .agg(
            F.sum("Days").alias("BusinessDays"),
            *(
                hll_sketch_agg(column, SKETCH_BITS).alias(name)
                for name, column in distinct_cols.items()
            ),
        )
    )
    period_labels = array(
        date_format("Month", "yyyy-MM"),
        quarter_name("Month"),
        date_format("Month", "yyyy"),
    )
    return (
        monthly_sketches.withColumn("Period", explode(period_labels))
        .groupBy("Period")
        .agg(
            F.sum("BusinessDays").alias("BusinessDays"),
            *(
                hll_sketch_estimate(hll_union_agg(name)).alias(name)
                for name in distinct_cols
            ),
        )
    )


def _explode_closed_months(rows: DataFrame, period: Period) -> DataFrame:
    """Explode each row into one row per ``Month`` in its ``Calendar``, with the number of closed ``Days``."""
    month_structs = ", ".join(
        f"struct(DATE'{m.first_day}', DATE'{m.last_day}')" for m in period.months()
    )
    return (
        rows.selectExpr("*", f"inline(array({month_structs})) AS (Month, MonthEnd)")
        .withColumn(
            "Days", DaySets(period).count_between("Calendar", "Month", "MonthEnd")
        )
        .filter("Days > 0")
    )
