"""Build per-street calendars of closed days from closure records.

A closure applies to the full length of both its streets, on every day that it overlaps. Streets
are identified by exact name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    date_sub,
    expr,
    shiftleft,
    unix_date,
)

from streetdues.functions.daysets import DaySets
from streetdues.operators import intervals
from streetdues.operators.nested import unpivot_endpoints
from streetdues.plans.silver import END, START, STREET_NAMES
from streetdues.policy import STANDARD, Policy

PERIOD_KEY = ("StreetClosureId", "ClosedStreetName")
PERIOD_DATES = ("CompensationStartDate", "CompensationEndDate")

_HALF_RANGE = 2**31


def is_eligible(policy: Policy) -> Column:
    """Return a predicate for the silver closures eligible for compensation under ``policy``."""
    in_period = intervals.overlaps_period(
        START, END, policy.period, policy.whole_last_day
    )
    return in_period & (col(START) <= col(END)) if policy.drop_inverted else in_period


def closures_in_period(closures: DataFrame, policy: Policy = STANDARD) -> DataFrame:
    """Return eligible closures with compensation dates clipped to the policy period."""
    clipped = intervals.clip_to_period(START, END, policy.period)
    return closures.filter(is_eligible(policy)).withColumns(
        dict(zip(PERIOD_DATES, clipped))
    )


def candidate_periods(closures: DataFrame, policy: Policy = STANDARD) -> DataFrame:
    """Unpivot each eligible closure into two rows, one per street, with its id and compensation dates."""
    keep_cols = ["StreetClosureId", *PERIOD_DATES]
    eligible_closures = closures_in_period(closures, policy)
    closure_streets = unpivot_endpoints(
        eligible_closures, keep_cols, STREET_NAMES, "ClosedStreetName"
    )
    return closure_streets.select(*PERIOD_KEY, *PERIOD_DATES)


def pack_dates(start: Column | str, end: Column | str) -> Column:
    """Pack two dates into a long that sorts by start, then by end.

    Taking the minimum of a long uses hash aggregation, whereas a struct would require sort aggregation.
    """
    return shiftleft(unix_date(start).cast("long"), 32) + unix_date(end) + _HALF_RANGE


def unpack_dates(
    packed_col: str, output_cols: tuple[str, str] = PERIOD_DATES
) -> list[Column]:
    """Unpack a column created by ``pack_dates`` into its two dates."""
    day_exprs = (
        f"shiftright({packed_col}, 32)",
        f"({packed_col} & {2 * _HALF_RANGE - 1}) - {_HALF_RANGE}",
    )
    return [
        expr(f"date_from_unix_date(int({day_expr})) AS {name}")
        for day_expr, name in zip(day_exprs, output_cols)
    ]


def distinct_closure_streets(
    candidates: DataFrame, policy: Policy = STANDARD
) -> DataFrame:
    """Deduplicate periods by closure id and street. Supports batch and streaming input.

    Keeps the earliest period by start date, then end date, unless the policy keeps all distinct
    periods. Null closure ids are treated as the same id.
    """
    if policy.all_periods:
        return candidates.distinct()
    earliest = candidates.groupBy(*PERIOD_KEY).agg(
        F.min(pack_dates(*PERIOD_DATES)).alias("Dates")
    )
    return earliest.select(*PERIOD_KEY, *unpack_dates("Dates"))


def select_payable_periods(closures: DataFrame, policy: Policy = STANDARD) -> DataFrame:
    """Return ``StreetClosureId``, ``ClosedStreetName`` and the start and end dates of each payable period."""
    return distinct_closure_streets(candidate_periods(closures, policy), policy)


def add_street_ranges(periods: DataFrame) -> DataFrame:
    """Add ``StreetName``, ``FirstDate``, ``LastDate`` and the inclusive ``Days`` count to each period.

    An inverted period (end before start) still covers the days between its two dates.
    """
    date_cols_sql = ", ".join(PERIOD_DATES)
    return periods.selectExpr(
        "*",
        "ClosedStreetName AS StreetName",
        f"least({date_cols_sql}) AS FirstDate",
        f"greatest({date_cols_sql}) AS LastDate",
        f"abs(datediff({date_cols_sql})) + 1L AS Days",
    )


def build_calendars_from_periods(
    periods: DataFrame, policy: Policy = STANDARD
) -> DataFrame:
    """Aggregate periods by ``StreetName`` into a ``Calendar`` (a day set) and a ``ClosedDays`` count.

    ``Periods`` counts the street's periods and ``PeriodDays`` sums their days, including overlaps.
    """
    day_sets = DaySets(policy.period)
    return (
        add_street_ranges(periods)
        .groupBy("StreetName")
        .agg(
            day_sets.union_of_ranges("FirstDate", "LastDate").alias("Calendar"),
            count("*").alias("Periods"),
            F.sum("Days").alias("PeriodDays"),
        )
        .withColumn("ClosedDays", day_sets.count("Calendar"))
    )


def build_street_calendars(closures: DataFrame, policy: Policy = STANDARD) -> DataFrame:
    """Build a calendar for each closed street; see ``build_calendars_from_periods``."""
    periods = candidate_periods(closures, policy)
    if not policy.all_periods:
        periods = distinct_closure_streets(periods, policy)
    return build_calendars_from_periods(periods, policy).select(
        "StreetName", "Calendar", "ClosedDays"
    )


def explode_period_days(closures: DataFrame, policy: Policy = STANDARD) -> DataFrame:
    """Explode each payable period into one row per day. Overlaps yield multiple rows per street and day."""
    days = intervals.explode_days(
        select_payable_periods(closures, policy), *PERIOD_DATES, "ClosureDate"
    )
    return days.selectExpr(
        "StreetClosureId", "ClosedStreetName AS StreetName", "ClosureDate"
    )


def closure_overlaps(periods: DataFrame) -> DataFrame:
    """Split each street's timeline into ``[From, Until)`` segments with a constant number of active periods."""
    return intervals.compute_overlap_segments(
        add_street_ranges(periods),
        ["StreetName"],
        col("FirstDate"),
        date_add("LastDate", 1),
    )


def closed_street_days(closures: DataFrame, policy: Policy = STANDARD) -> DataFrame:
    """Return one row per street and closed day, with the number of periods that cover it."""
    closed_segments = closure_overlaps(select_payable_periods(closures, policy)).filter(
        "Depth > 0"
    )
    days = intervals.explode_days(
        closed_segments, "From", date_sub("Until", 1), "ClosureDate"
    )
    return days.selectExpr("StreetName", "ClosureDate", "Depth AS ClosureCount")
