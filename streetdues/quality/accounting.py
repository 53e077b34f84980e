"""Reconciliation checks for lost or duplicated records between source feeds and stored tables."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    get,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    max_by,
    posexplode,
    struct,
    when,
    zeroifnull,
)

from streetdues.functions.money import sum_or_zero
from streetdues.functions.utc import date_literal, start_of_day, utc_date
from streetdues.operators.cleaning import all_not_null, any_not_null
from streetdues.operators.nested import unpivot_endpoints
from streetdues.plans import calendars, silver
from streetdues.policy import STANDARD, Policy
from streetdues.sources.scratch import materialize

CLOSURE_OUTCOMES = (
    "missing_street",
    "missing_start",
    "in_period",
    "last_day",
    "outside_period",
)

# Allow for floating-point error, as totals are summed in different orders.
ABSOLUTE_TOLERANCE = 0.01
RELATIVE_TOLERANCE = 1e-9


class ReconciliationError(RuntimeError):
    """Raised when the ledger does not match the stored gold tables."""


def audit_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the position, type, row count and null count per table and column. Each table is scanned once."""

    def profile_table(name: str, df: DataFrame) -> DataFrame:
        counts_df = df.agg(
            count("*").alias("RowCount"), array(*map(count, df.columns)).alias("Filled")
        )
        column_names, data_types = (lit(list(values)) for values in zip(*df.dtypes))
        return counts_df.select(
            "RowCount", posexplode("Filled").alias("Index", "Filled")
        ).select(
            lit(name).alias("TableName"),
            get(column_names, "Index").alias("ColumnName"),
            expr("Index + 1 AS Position"),
            get(data_types, "Index").alias("DataType"),
            "RowCount",
            expr("RowCount - Filled AS NullCount"),
        )

    return reduce(
        DataFrame.unionByName, (profile_table(name, df) for name, df in tables.items())
    )


def count_feed_outcomes(
    raw_closures_df: DataFrame, pages_df: DataFrame, policy: Policy = STANDARD
) -> DataFrame:
    """Count the closure and register records dropped at each step, and those that qualify for payment.

    ``last_day`` counts closures excluded only because they start during the last day of the period.
    """
    start = col(silver.START)
    last_day = policy.period.last_day
    starts_during_last_day = (utc_date(start) == date_literal(last_day)) & (
        start > start_of_day(last_day)
    )
    outcome = (
        when(~all_not_null(silver.REQUIRED_CLOSURE_COLUMNS), "missing_street")
        .when(isnull(start), "missing_start")
        .when(calendars.is_eligible(policy), "in_period")
        .when(starts_during_last_day, "last_day")
        .otherwise("outside_period")
    )
    classified_df = silver.conform_closures(raw_closures_df).select(
        outcome.alias("Outcome"), *silver.STREET_NAMES
    )
    endpoints_df = unpivot_endpoints(
        classified_df, ["Outcome"], silver.STREET_NAMES, "ClosedStreetName"
    )
    counts_df = materialize(endpoints_df.groupBy("Outcome", "ClosedStreetName").count())
    aggs = (
        expr(f"zeroifnull(sum(IF(Outcome = '{name}', count, 0)) div 2) AS {name}")
        for name in CLOSURE_OUTCOMES
    )
    closed_streets_df = counts_df.filter("Outcome = 'in_period'").select(
        "ClosedStreetName"
    )
    return _unpivot_outcomes("closures", counts_df.agg(*aggs)).unionByName(
        _count_business_outcomes(pages_df, closed_streets_df)
    )


def _count_business_outcomes(
    pages_df: DataFrame, closed_streets_df: DataFrame
) -> DataFrame:
    """Count the register records that are empty, superseded by a later version, paid or unpaid.

    Records are pre-aggregated by business and then by street, so the join runs on one row per street.
    """
    has_data = any_not_null(silver.BUSINESS_ATTRIBUTE_COLUMNS)
    streets_df = (
        silver.parse_business_records(pages_df)
        .groupBy("BusinessId")
        .agg(
            count_if(~has_data).alias("Empty"),
            count_if(has_data).alias("Versions"),
            max_by("StreetName", struct(has_data, *silver.version_order())).alias(
                "StreetName"
            ),
        )
        .groupBy("StreetName")
        .agg(
            F.sum("Empty").alias("Empty"),
            F.sum("Versions").alias("Versions"),
            count_if(col("Versions") > 0).alias("Kept"),
        )
    )
    business_count = col("Kept")
    is_closed = isnotnull("ClosedStreetName")
    counts_df = streets_df.join(
        closed_streets_df, col("StreetName") == col("ClosedStreetName"), "left"
    ).agg(
        sum_or_zero("Empty").alias("empty"),
        sum_or_zero(col("Versions") - business_count).alias("superseded"),
        sum_or_zero(when(is_closed, business_count)).alias("paid"),
        sum_or_zero(when(~is_closed, business_count)).alias("unpaid"),
    )
    return _unpivot_outcomes("businesses", counts_df)


def reconcile(
    ledger_df: DataFrame, businesses_df: DataFrame, streets_df: DataFrame
) -> DataFrame:
    """Compare day counts and compensation totals per street across the ledger and both gold tables."""
    ledger_totals_df = ledger_df.groupBy("StreetName").agg(
        count("*").alias("LedgerDays"), F.sum("DailyCompensation").alias("LedgerTotal")
    )
    business_totals_df = businesses_df.groupBy("StreetName").agg(
        F.sum("CompensatedDays").alias("BusinessDays"),
        F.sum("TotalCompensation").alias("BusinessTotal"),
    )
    street_totals_df = streets_df.selectExpr(
        "StreetName",
        "CompensatedBusinessDays AS StreetDays",
        "TotalCompensation AS StreetTotal",
    )
    day_columns = ["LedgerDays", "BusinessDays", "StreetDays"]
    total_columns = ["LedgerTotal", "BusinessTotal", "StreetTotal"]
    amounts = [zeroifnull(column) for column in total_columns]
    tolerance = greatest(
        lit(ABSOLUTE_TOLERANCE), F.abs("StreetTotal") * RELATIVE_TOLERANCE
    )
    is_balanced = (
        all_not_null(day_columns)
        & (greatest(*day_columns) == least(*day_columns))
        & (greatest(*amounts) <= least(*amounts) + tolerance)
    )
    return (
        ledger_totals_df.join(business_totals_df, "StreetName", "full")
        .join(street_totals_df, "StreetName", "full")
        .select(
            "StreetName", *day_columns, *total_columns, is_balanced.alias("Balanced")
        )
    )


def assert_reconciled(reconciliation_df: DataFrame) -> None:
    """Raise ``ReconciliationError`` if any street fails reconciliation."""
    mismatch_count, example_street = (
        reconciliation_df.filter("NOT Balanced")
        .agg(count("*"), F.min("StreetName"))
        .first()
    )
    if mismatch_count:
        raise ReconciliationError(
            f"{mismatch_count} streets do not balance, among them {example_street!r}"
        )


def _unpivot_outcomes(feed: str, counts_df: DataFrame) -> DataFrame:
    unpivoted_df = counts_df.unpivot([], counts_df.columns, "Outcome", "Records")
    return unpivoted_df.select(lit(feed).alias("Feed"), "*")
