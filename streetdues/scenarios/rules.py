"""Measure the impact of individual payment rules on each business and closure."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_sub, greatest, least, when

from streetdues.functions.daysets import DaySets
from streetdues.functions.money import daily_amount
from streetdues.functions.utc import date_literal, utc_date
from streetdues.operators.joins import salted_join
from streetdues.plans import calendars
from streetdues.plans.gold import price_businesses
from streetdues.plans.silver import SilverTables
from streetdues.policy import STANDARD, Policy
from streetdues.sources.scratch import materialize, materialize_all


def pay_once_savings(silver: SilverTables, policy: Policy = STANDARD) -> DataFrame:
    """Compute the extra cost per compensated business if each closure's days were paid separately."""
    calendars_df = calendars.build_calendars_from_periods(
        calendars.select_payable_periods(silver.closures, policy), policy
    )
    payouts_df = price_businesses(
        silver.businesses, calendars_df, policy, addresses=silver.addresses
    )
    return payouts_df.selectExpr(
        "BusinessId",
        "StreetName",
        "Periods AS MatchedClosures",
        "PeriodDays AS MatchedDays",
        "CompensatedDays",
        "(PeriodDays - CompensatedDays) * DailyCompensation AS AvoidedCompensation",
    )


def lost_closure_periods(
    closures_df: DataFrame, policy: Policy = STANDARD
) -> DataFrame:
    """Return the periods dropped by keeping only the earliest period per closure ID and street.

    ``UnpaidDays`` counts the days of each dropped period that no paid period on the street covers.

    Periods are deduplicated first, so each window partition holds a given date range at most once.
    """
    day_sets = DaySets(policy.period)
    key_cols = calendars.PERIOD_KEY
    candidates_df = materialize(
        calendars.candidate_periods(closures_df, policy)
        .distinct()
        .withColumn("Dates", calendars.pack_dates(*calendars.PERIOD_DATES))
        .withColumn("Kept", F.min("Dates").over(Window.partitionBy(*key_cols)))
    )
    paid_calendars_df = calendars.build_calendars_from_periods(
        candidates_df.filter("Dates = Kept"), policy
    )
    dropped_df = calendars.add_street_ranges(candidates_df.filter("Dates != Kept"))
    return salted_join(
        dropped_df, paid_calendars_df, ["StreetName"], ["StreetClosureId", "Dates"]
    ).select(
        *key_cols,
        col("CompensationStartDate").alias("LostStartDate"),
        col("CompensationEndDate").alias("LostEndDate"),
        *calendars.unpack_dates("Kept", ("KeptStartDate", "KeptEndDate")),
        (
            col("Days") - day_sets.count_between("Calendar", "FirstDate", "LastDate")
        ).alias("UnpaidDays"),
    )


def compare_payouts(
    silver: SilverTables, alternative: Policy, baseline: Policy = STANDARD
) -> DataFrame:
    """Return compensated days and totals under both policies for each business paid by either."""

    def count_closed_days(policy: Policy, output_col: str) -> DataFrame:
        calendars_df = calendars.build_street_calendars(silver.closures, policy)
        return calendars_df.selectExpr("StreetName", f"ClosedDays AS {output_col}")

    street_days_df = (
        count_closed_days(alternative, "CompensatedDays")
        .join(count_closed_days(baseline, "StandardDays"), "StreetName", "full")
        .fillna(0)
    )
    area = col("Area")
    joined_df = salted_join(
        silver.businesses,
        street_days_df,
        ["StreetName"],
        ["BusinessId"],
        census=silver.addresses,
    )
    return joined_df.select(
        "BusinessId",
        "StreetName",
        "Area",
        "CompensatedDays",
        (col("CompensatedDays") * daily_amount(area, alternative)).alias(
            "TotalCompensation"
        ),
        "StandardDays",
        (col("StandardDays") * daily_amount(area, baseline)).alias(
            "StandardCompensation"
        ),
    )


def as_of_compensation(
    history_df: DataFrame, closures_df: DataFrame, policy: Policy = STANDARD
) -> DataFrame:
    """Compute compensation using the business revision in effect on each closed day.

    A revision is effective from its import date; the first revision also covers all earlier dates. The
    result has one row per business and street. Each revision's date range is intersected with its
    street's calendar, which avoids exploding businesses into one row per day.
    """
    day_sets = DaySets(policy.period)
    period = policy.period
    first_day = when(col("Revision") > 1, utc_date("ValidFrom"))
    last_day = date_sub(utc_date("ValidTo"), 1)
    revisions_df = history_df.select(
        "BusinessId",
        "StreetName",
        "Area",
        greatest(first_day, date_literal(period.first_day)).alias("FirstDate"),
        least(last_day, date_literal(period.last_day)).alias("LastDate"),
    )
    effective_df, calendars_df = materialize_all(
        revisions_df.filter("FirstDate <= LastDate"),
        calendars.build_street_calendars(closures_df, policy),
    )
    paid_days_df = (
        salted_join(effective_df, calendars_df, ["StreetName"], ["BusinessId"])
        .withColumn("PaidDates", day_sets.between("Calendar", "FirstDate", "LastDate"))
        .withColumn("Days", day_sets.count("PaidDates"))
    )
    amount = when(col("Days") > 0, col("Days") * daily_amount(col("Area"), policy))
    return (
        paid_days_df.groupBy("BusinessId", "StreetName")
        .agg(
            F.sum("Days").alias("CompensatedDays"),
            F.sum(amount).alias("TotalCompensation"),
            F.min(day_sets.earliest("PaidDates")).alias("FirstPaidDate"),
            F.max(day_sets.latest("PaidDates")).alias("LastPaidDate"),
        )
        .filter("CompensatedDays > 0")
    )
