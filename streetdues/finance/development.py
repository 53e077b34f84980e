"""Cost development: how a period's known cost changes as closures are reported."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, expr, lag, lead, lit, trunc

from streetdues.functions.daysets import DaySets
from streetdues.functions.money import sum_or_zero
from streetdues.functions.utc import utc_date
from streetdues.operators.nested import unpivot_endpoints
from streetdues.operators.ranking import add_running_totals
from streetdues.plans import calendars
from streetdues.plans.gold import street_exposure
from streetdues.plans.silver import STREET_NAMES, SilverTables
from streetdues.policy import STANDARD, Policy


def cost_development(silver: SilverTables, policy: Policy = STANDARD) -> DataFrame:
    """Return the change in known street days and cost per landing month, with the cumulative cost.

    Closures that arrive after a period ends indicate the reserve needed for the next one. Closures must
    include ``landed_at``, and costs use the current business register. A late-arriving period can supersede
    a longer one, so monthly changes can be negative. The final ``KnownCost`` is the total under ``policy``.
    """
    day_sets = DaySets(policy.period)
    versioned_calendars = (
        calendars.add_street_ranges(_get_effective_periods(silver.closures, policy))
        .groupBy("StreetName", "Reported", "Displaced")
        .agg(day_sets.union_of_ranges("FirstDate", "LastDate").alias("Calendar"))
    )
    # Emit current calendars once and carry them forward; repeat the others monthly until they are superseded.
    monthly_calendars = versioned_calendars.selectExpr(
        "*",
        "explode(sequence(Reported, coalesce(Displaced, Reported), INTERVAL 1 MONTH)) AS LandingMonth",
    ).selectExpr(
        "StreetName",
        "LandingMonth",
        "IF(Displaced IS NULL, Calendar, NULL) AS Staying",
        "IF(LandingMonth < Displaced, Calendar, NULL) AS Passing",
    )
    month_window = Window.partitionBy("StreetName").orderBy("LandingMonth")
    street_deltas = (
        monthly_calendars.groupBy("StreetName", "LandingMonth")
        .agg(
            day_sets.union("Staying").alias("Staying"),
            day_sets.union("Passing").alias("Passing"),
        )
        .withColumn("Staying", day_sets.union_over("Staying", month_window))
        .withColumn("Known", day_sets.either("Staying", "Passing"))
        .withColumn(
            "Days",
            day_sets.count("Known")
            - lag(day_sets.count("Known"), 1, 0).over(month_window),
        )
        .filter("Days != 0")
    )
    monthly_deltas = (
        street_deltas.join(
            street_exposure(silver.businesses, policy), "StreetName", "left"
        )
        .groupBy("LandingMonth")
        .agg(
            F.sum("Days").alias("NewStreetDays"),
            sum_or_zero(expr("Days * DailyCost")).alias("NewCost"),
        )
    )
    return add_running_totals(
        monthly_deltas, [asc("LandingMonth")], {"KnownCost": col("NewCost")}
    )


def _get_effective_periods(closures: DataFrame, policy: Policy) -> DataFrame:
    """Return periods in effect at any month end, valid from ``Reported`` until ``Displaced`` (null if current)."""
    reported_month = trunc(utc_date("landed_at"), "month").alias("Reported")
    keep_cols = ["StreetClosureId", reported_month, *calendars.PERIOD_DATES]
    periods = unpivot_endpoints(
        calendars.closures_in_period(closures, policy),
        keep_cols,
        STREET_NAMES,
        "ClosedStreetName",
    )
    if policy.all_periods:
        return periods.withColumn("Displaced", lit(None).cast("date"))
    month_window = Window.partitionBy(*calendars.PERIOD_KEY).orderBy("Reported")
    return (
        periods.groupBy(*calendars.PERIOD_KEY, "Reported")
        .agg(F.min(calendars.pack_dates(*calendars.PERIOD_DATES)).alias("Dates"))
        .withColumn(
            "Chosen",
            F.min("Dates").over(
                month_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
        )
        .filter("Chosen IS NULL OR Dates < Chosen")
        .select(
            "*",
            lead("Reported").over(month_window).alias("Displaced"),
            *calendars.unpack_dates("Dates"),
        )
    )
