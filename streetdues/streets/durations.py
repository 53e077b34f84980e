"""Duration, continuity and frequency metrics for street closures."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, min_by, struct

from streetdues.functions import utc
from streetdues.functions.daysets import DaySets
from streetdues.operators.intervals import compute_overlap_segments, slice_ranges
from streetdues.operators.nested import unpivot_endpoints
from streetdues.operators.sketches import approx_top_values
from streetdues.plans.calendars import build_street_calendars
from streetdues.plans.silver import END, START, STREET_NAMES
from streetdues.policy import STANDARD, Period, Policy

_SLICE_SECONDS = 14 * utc.SECONDS_PER_DAY


def compute_closure_spells(
    closures_df: DataFrame, policy: Policy = STANDARD
) -> DataFrame:
    """Return each street's spells of consecutive closed days, with the gap in days since the previous spell.

    Spells are derived from each street's single calendar row, so no additional shuffle is needed.
    """
    closed_dates_df = build_street_calendars(closures_df, policy).select(
        "StreetName", DaySets(policy.period).dates("Calendar").alias("Dates")
    )
    boundaries_df = closed_dates_df.selectExpr(
        "StreetName",
        "filter(Dates, (day, i) -> NOT get(Dates, i - 1) <=> date_sub(day, 1)) AS Firsts",
        "filter(Dates, (day, i) -> NOT get(Dates, i + 1) <=> date_add(day, 1)) AS Lasts",
    )
    return boundaries_df.selectExpr(
        "*", "posexplode_outer(Firsts) AS (Spell, FirstDate)"
    ).selectExpr(
        "StreetName",
        "FirstDate",
        "Lasts[Spell] AS LastDate",
        "datediff(Lasts[Spell], FirstDate) + 1 AS Days",
        "datediff(FirstDate, get(Lasts, Spell - 1)) - 1 AS OpenDaysBefore",
    )


def compute_closed_hours(
    closures_df: DataFrame, period: Period = STANDARD.period
) -> DataFrame:
    """Compute each street's total closed hours, peak concurrent closures and the start of that peak.

    Uses exact timestamps and includes every phase of a closure; only exact duplicates are dropped.
    Overlaps are computed in 14-day slices to spread skewed streets across many tasks.
    """
    start = greatest(START, utc.start_of_day(period.first_day))
    stop = least(END, utc.end_of_day(period.last_day))
    valid_df = closures_df.filter((col(START) < col(END)) & (start < stop))
    ranges_df = unpivot_endpoints(
        valid_df, ["StreetClosureId", START, END], STREET_NAMES, "StreetName"
    )
    slices_df = slice_ranges(
        ranges_df.distinct(), ["StreetName"], start, stop, _SLICE_SECONDS
    )
    segments_df = compute_overlap_segments(
        slices_df, ["StreetName", "Slice"], col("Start"), col("Stop")
    )
    closed_df = segments_df.filter("Depth > 0")
    return closed_df.groupBy("StreetName").agg(
        (F.sum(utc.seconds_between("From", "Until")) / utc.SECONDS_PER_HOUR).alias(
            "ClosedHours"
        ),
        F.max("Depth").alias("PeakClosures"),
        min_by("From", struct(-col("Depth"), "From")).alias("PeakFrom"),
    )


def find_frequent_streets(
    closures_df: DataFrame, min_support: float = 0.005, epsilon: float = 0.001
) -> DataFrame:
    """Return all streets whose share of mentions is at least ``min_support``, and none below ``min_support - epsilon``.

    Each task keeps one fixed-size frequent-items sketch, which avoids shuffling street names. The
    count error is less than ``epsilon / 2`` times the total number of mentions.
    """
    mentions_df = unpivot_endpoints(closures_df, [], STREET_NAMES, "StreetName")
    summary_df = approx_top_values(
        mentions_df, col("StreetName"), math.ceil(4 / epsilon)
    )
    return summary_df.selectExpr(
        "inline(Top) AS (StreetName, EstimatedMentions)", "Total AS TotalMentions"
    ).filter(
        col("EstimatedMentions") >= col("TotalMentions") * (min_support - epsilon / 2)
    )
