"""Gold layer: compensation per business and aggregated per street.

Each business has one street and one area, so its compensated days equal its street's closed days and
its daily amount is constant. Businesses are therefore joined to one calendar row per street. Joining
directly to closures would fan out to businesses x closures x days rows on a busy street.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, col, count, lit

from streetdues.functions.money import daily_amount, positive_ratio, round_to_cents
from streetdues.operators.joins import salted_join
from streetdues.operators.ranking import add_row_numbers, add_running_totals
from streetdues.plans import tables
from streetdues.plans.calendars import build_street_calendars
from streetdues.plans.silver import END, START, STREET_NAMES, SilverTables
from streetdues.policy import STANDARD, Policy
from streetdues.sources.scratch import materialize_all
from streetdues.sources.warehouse import Warehouse


def checkpoint_inputs(silver: SilverTables) -> SilverTables:
    """Checkpoint the eight columns that compensation depends on, for jobs that compute it repeatedly."""
    businesses = silver.businesses.select("BusinessId", "StreetName", "Area")
    closures = silver.closures.select("StreetClosureId", *STREET_NAMES, START, END)
    return SilverTables(*materialize_all(businesses, closures))


def price_businesses(
    businesses: DataFrame,
    calendars: DataFrame,
    policy: Policy = STANDARD,
    how: str = "inner",
    addresses: DataFrame | None = None,
    by: Sequence[str] = ("StreetName",),
) -> DataFrame:
    """Join businesses to calendars on the ``by`` keys and compute their compensation.

    Adds ``CompensatedDays``, ``DailyCompensation`` and ``TotalCompensation``. With ``how="left"``,
    businesses on streets without closures are kept, with ``Paid`` false and null days and total.
    The join is salted to handle skewed streets; see ``SilverTables`` for ``addresses``.
    """
    return (
        salted_join(businesses, calendars, by, ["BusinessId"], how, addresses)
        .withColumn("DailyCompensation", daily_amount(col("Area"), policy))
        .selectExpr(
            "*",
            "ClosedDays IS NOT NULL AS Paid",
            "ClosedDays AS CompensatedDays",
            "ClosedDays * DailyCompensation AS TotalCompensation",
        )
    )


def paid_businesses(
    silver: SilverTables, policy: Policy = STANDARD, calendars: DataFrame | None = None
) -> DataFrame:
    """Return the businesses on closed streets, with compensation columns added.

    Pass ``calendars`` to reuse street calendars already built under the same policy.
    """
    if calendars is None:
        calendars = build_street_calendars(silver.closures, policy)
    return price_businesses(
        silver.businesses, calendars, policy, "inner", silver.addresses
    )


def paid_and_unpaid_businesses(
    silver: SilverTables, policy: Policy = STANDARD
) -> DataFrame:
    """Return all businesses with a ``Paid`` flag and, where paid, their compensation."""
    calendars = build_street_calendars(silver.closures, policy)
    return price_businesses(
        silver.businesses, calendars, policy, "left", silver.addresses
    )


def to_business_table(paid_df: DataFrame) -> DataFrame:
    """Project compensated businesses onto the gold business table schema."""
    return paid_df.select(
        "BusinessId",
        "StreetName",
        "Area",
        "CompensatedDays",
        "TotalCompensation",
        positive_ratio("TotalCompensation", "Area").alias("CostPerArea"),
        positive_ratio("TotalCompensation", "CompensatedDays").alias(
            "AverageDailyCompensation"
        ),
    )


def business_compensation(
    silver: SilverTables, policy: Policy = STANDARD, calendars: DataFrame | None = None
) -> DataFrame:
    """Return the compensated days and total compensation for each business on a closed street."""
    return to_business_table(paid_businesses(silver, policy, calendars))


def aggregate_by_street(business_totals: DataFrame) -> DataFrame:
    """Aggregate per-business totals by street. The business with a null ID is summed but not counted."""
    street_totals = business_totals.groupBy("StreetName").agg(
        count("BusinessId").alias("AffectedBusinesses"),
        F.sum("Area").alias("TotalBusinessArea"),
        F.sum("CompensatedDays").alias("CompensatedBusinessDays"),
        F.sum("TotalCompensation").alias("TotalCompensation"),
    )
    return _with_street_ratios(street_totals)


def street_exposure(businesses: DataFrame, policy: Policy = STANDARD) -> DataFrame:
    """Return each street's business count (``Businesses``) and cost per closed day (``DailyCost``)."""
    return (
        businesses.filter("StreetName IS NOT NULL")
        .groupBy("StreetName")
        .agg(
            count("*").alias("Businesses"),
            count("BusinessId").alias("AffectedBusinesses"),
            F.sum("Area").alias("TotalBusinessArea"),
            F.sum(daily_amount(col("Area"), policy)).alias("DailyCost"),
        )
    )


def price_streets(exposure: DataFrame, calendars: DataFrame) -> DataFrame:
    """Build the gold street table from two street-level inputs, without computing per-business totals."""
    street_totals = exposure.join(calendars, "StreetName").selectExpr(
        "StreetName",
        "AffectedBusinesses",
        "TotalBusinessArea",
        "Businesses * ClosedDays AS CompensatedBusinessDays",
        "DailyCost * ClosedDays AS TotalCompensation",
    )
    return _with_street_ratios(street_totals)


def street_compensation(silver: SilverTables, policy: Policy = STANDARD) -> DataFrame:
    """Return compensation totals for each closed street that has businesses."""
    exposure = street_exposure(silver.businesses, policy)
    return price_streets(exposure, build_street_calendars(silver.closures, policy))


def payout_sort_order(tie_breaker: str) -> list[Column]:
    """Return the payout sort keys: total rounded to cents, descending, then ``tie_breaker``."""
    return [round_to_cents("TotalCompensation").desc(), asc_nulls_first(tie_breaker)]


def rank_businesses_by_compensation(business_totals: DataFrame) -> DataFrame:
    """Add a ``Position`` rank to the gold business table, starting at 1 for the largest payout."""
    ranked = add_row_numbers(
        business_totals, payout_sort_order("BusinessId"), "Position"
    )
    return ranked.select("Position", *business_totals.columns)


def rank_streets_by_compensation(street_totals: DataFrame) -> DataFrame:
    """Add a ``Position`` rank and a running compensation total to the gold street table."""
    running_total_exprs = {
        "Position": lit(1),
        "RunningCompensation": col("TotalCompensation"),
    }
    ranked = add_running_totals(
        street_totals, payout_sort_order("StreetName"), running_total_exprs
    )
    return ranked.select("Position", *street_totals.columns, "RunningCompensation")


def publish_business_totals(
    warehouse: Warehouse,
    silver: SilverTables,
    policy: Policy = STANDARD,
    run_id: str | None = None,
    calendars: DataFrame | None = None,
) -> DataFrame:
    """Overwrite the gold business table. Schema changes are rejected."""
    table = tables.gold_businesses(policy.period)
    return warehouse.overwrite_table(
        business_compensation(silver, policy, calendars), table, run_id
    )


def publish_gold(
    warehouse: Warehouse,
    silver: SilverTables,
    policy: Policy = STANDARD,
    run_id: str | None = None,
    calendars: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Overwrite both gold tables. The street table is aggregated from the stored business table."""
    businesses = publish_business_totals(warehouse, silver, policy, run_id, calendars)
    streets = aggregate_by_street(businesses)
    return businesses, warehouse.overwrite_table(
        streets, tables.gold_streets(policy.period), run_id
    )


def _with_street_ratios(street_totals: DataFrame) -> DataFrame:
    divisors = {
        "CostPerArea": "TotalBusinessArea",
        "AverageCompensationPerBusiness": "AffectedBusinesses",
    }
    return street_totals.withColumns(
        {
            name: positive_ratio("TotalCompensation", divisor)
            for name, divisor in divisors.items()
        }
    )
