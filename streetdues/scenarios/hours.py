"""Prorate compensation by lost trading time instead of paying for whole days.

The 1440 minutes of a day are stored as an array of 24 bitmasks, one per hour. Each closure sets the bits for
the minutes it covers, and closures on the same street and day are merged with ``bit_or``. A business is
paid for the fraction of that weekday's trading minutes that overlap the closed minutes.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode_outer,
    expr,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    lower,
    map_from_entries,
    regexp_extract_all,
    split,
    struct,
    try_divide,
    try_element_at,
    unix_date,
    weekday,
    when,
    zeroifnull,
)

from streetdues.operators.intervals import explode_days
from streetdues.operators.joins import lookup
from streetdues.operators.nested import unpivot_endpoints
from streetdues.plans import calendars
from streetdues.plans.gold import price_businesses
from streetdues.plans.silver import END, START, STREET_NAMES, SilverTables
from streetdues.policy import STANDARD, Policy
from streetdues.sources.scratch import (
    materialize,
    materialize_all,
    materialize_to_parquet,
)

MINUTES_PER_DAY = 1440

# Time ranges, in minutes after midnight, for description keywords and the default trading hours.
ALL_DAY = (0, MINUTES_PER_DAY)
NIGHT = (22 * 60, 6 * 60)
DAYLIGHT = (6 * 60, 18 * 60)
DEFAULT_TRADING_WINDOW = (8 * 60, 20 * 60)

# Days of the week (Monday = 0) on which weekday-only closures do not apply.
WEEKEND = (4, 5)

# English and Hebrew flag values and schedule patterns used in the closure feed.
NIGHT_FLAGS = ("1", "y", "yes", "true", "כן")
_ALL_DAY_PATTERN = r"all day|כל היום"
_NIGHT_PATTERN = r"\b(?:over)?night|לילה|לילות"
_DAYLIGHT_PATTERN = r"dusk|daytime|daylight"
_WEEKDAYS_ONLY_PATTERN = r"weekday|ימי חול"
_TIME_PATTERN = r"(?:[01]?\d|2[0-4]):[0-5]\d"
_TIME_RANGE_PATTERN = rf"(?<!\d){_TIME_PATTERN}\s*[-–]\s*{_TIME_PATTERN}(?!\d)"


def parse_schedules(closures_df: DataFrame) -> DataFrame:
    """Add each closure's daily start and end minute (``Daily``) and a ``WeekdaysOnly`` flag.

    Explicit time ranges anywhere in the description take precedence and produce one row each,
    followed by keywords and then the night flag. Closures with no recognizable schedule default to
    all day, which favours the business. A range that ends at or before its start wraps past midnight.
    """
    description = lower("ClosureDescription")
    all_day, night, daylight = (lit(list(span)) for span in (ALL_DAY, NIGHT, DAYLIGHT))
    daily_span = (
        when(
            isnotnull("Clock"),
            expr("array(Clock[0] * 60 + Clock[1], Clock[2] * 60 + Clock[3])"),
        )
        .when(description.rlike(_ALL_DAY_PATTERN), all_day)
        .when(description.rlike(_NIGHT_PATTERN), night)
        .when(description.rlike(_DAYLIGHT_PATTERN), daylight)
        .when(lower("NightClosureRaw").isin(*NIGHT_FLAGS), night)
        .otherwise(all_day)
    )
    time_ranges = regexp_extract_all("ClosureDescription", lit(_TIME_RANGE_PATTERN), 0)
    return (
        closures_df.withColumn("Clock", explode_outer(time_ranges))
        .withColumn("Clock", split("Clock", r"\D+").cast("array<int>"))
        .withColumns(
            {
                "Daily": daily_span,
                "WeekdaysOnly": description.rlike(_WEEKDAYS_ONLY_PATTERN).eqNullSafe(
                    True
                ),
            }
        )
        .drop("Clock")
    )


def compute_closed_minutes(
    closures_df: DataFrame,
    policy: Policy = STANDARD,
    weekend: tuple[int, ...] = WEEKEND,
) -> DataFrame:
    """Compute the ``Closed`` minute bitmasks for each street and each day eligible under ``policy``.

    If a closure ends after it starts, its first and last days are clipped to its start and end
    timestamps.
    """
    has_duration = col(END) > col(START)
    epoch_minutes = (
        when(has_duration, expr(f"unix_seconds({name}) div 60")).alias(name)
        for name in (START, END)
    )
    in_period_df = parse_schedules(calendars.closures_in_period(closures_df, policy))
    columns = [
        "StreetClosureId",
        *STREET_NAMES,
        *calendars.PERIOD_DATES,
        "Daily",
        "WeekdaysOnly",
        *epoch_minutes,
    ]
    schedules_df = materialize(in_period_df.select(columns).distinct())
    endpoints_df = unpivot_endpoints(
        schedules_df, ["*"], STREET_NAMES, "ClosedStreetName"
    )
    join_keys = [*calendars.PERIOD_KEY, *calendars.PERIOD_DATES]
    eligible_periods_df = calendars.distinct_closure_streets(
        endpoints_df.select(*join_keys), policy
    )
    eligible_df = lookup(
        endpoints_df, eligible_periods_df, join_keys, "left_semi", null_safe=True
    )

    same_day_span = expr(
        "explode(IF(Daily[0] < Daily[1], array(Daily),"
        f" array(array(0, Daily[1]), array(Daily[0], {MINUTES_PER_DAY}))))"
    )
    midnight = unix_date("ClosureDate").cast("long") * MINUTES_PER_DAY
    is_excluded_day = col("WeekdaysOnly") & weekday("ClosureDate").isin(*weekend)
    spans_df = explode_days(
        eligible_df.withColumn("Span", same_day_span),
        *calendars.PERIOD_DATES,
        "ClosureDate",
    ).select(
        col("ClosedStreetName").alias("StreetName"),
        "ClosureDate",
        greatest(col("Span")[0], col(START) - midnight).alias("First"),
        when(is_excluded_day, 0)
        .otherwise(least(col("Span")[1], col(END) - midnight))
        .alias("Stop"),
    )
    return spans_df.groupBy("StreetName", "ClosureDate").agg(
        _union_of_spans("First", "Stop").alias("Closed")
    )


def build_trading_schedules(opening_hours_df: DataFrame) -> DataFrame:
    """Build a map per ``Usage`` from each trading weekday (Monday = 1) to its open-minute bitmasks."""
    daily_masks_df = opening_hours_df.groupBy("usage_name", "weekday").agg(
        _union_of_spans("open_minute", "close_minute").alias("Open")
    )
    weekly_schedule = map_from_entries(collect_list(struct("weekday", "Open")))
    return daily_masks_df.groupBy(col("usage_name").alias("Usage")).agg(
        weekly_schedule.alias("Week")
    )


def prorated_compensation(
    silver: SilverTables,
    opening_hours_df: DataFrame,
    policy: Policy = STANDARD,
    default_window: tuple[int, int] = DEFAULT_TRADING_WINDOW,
) -> DataFrame:
    """Compute lost trading hours and prorated compensation for each paid business.

    Usage types missing from ``opening_hours_df`` are assumed to trade during ``default_window`` every day.
    ``EquivalentDays`` sums the fraction of trading time lost each day; non-trading days contribute zero.
    """
    schedules_df = materialize_to_parquet(build_trading_schedules(opening_hours_df))
    schedule_keys_df = schedules_df.selectExpr("Usage", "Usage AS Timetable")
    premises_df = silver.businesses.select("BusinessId", "StreetName", "Area", "Usage")
    businesses_df, closed_minutes_df = materialize_all(
        lookup(premises_df, schedule_keys_df, ["Usage"], "left").withColumn(
            "Timetable", struct("Timetable")
        ),
        compute_closed_minutes(silver.closures, policy),
    )
    # Limit join fan-out to one row per street, schedule and day, regardless of business and closure counts.
    street_schedules_df = businesses_df.select(
        "StreetName", "Timetable", col("Timetable.Timetable").alias("Usage")
    ).distinct()
    scheduled_masks = try_element_at("Week", weekday("ClosureDate") + 1)
    default_masks = _build_hourly_expr(
        "array({})", ", ", lambda hour: _minute_mask_for_hour(*default_window, hour)
    )
    lost_minutes = _build_hourly_expr(
        "{}", " + ", lambda hour: f"bit_count(Open[{hour}] & Closed[{hour}])"
    )
    trading_minutes = _build_hourly_expr(
        "{}", " + ", lambda hour: f"bit_count(Open[{hour}])"
    )
    losses_df = (
        lookup(street_schedules_df, schedules_df, ["Usage"], "left")
        .join(closed_minutes_df, "StreetName")
        .withColumn(
            "Open", when(isnull("Week"), default_masks).otherwise(scheduled_masks)
        )
        .withColumns({"Lost": lost_minutes, "Traded": trading_minutes})
        .groupBy("StreetName", "Timetable")
        .agg(
            count("*").alias("ClosedDays"),
            zeroifnull(F.sum("Lost") / 60).alias("LostTradingHours"),
            zeroifnull(F.sum(try_divide("Lost", "Traded"))).alias("EquivalentDays"),
        )
    )
    return price_businesses(
        businesses_df, losses_df, policy, by=["StreetName", "Timetable"]
    ).selectExpr(
        "BusinessId",
        "StreetName",
        "Area",
        "CompensatedDays",
        "LostTradingHours",
        "EquivalentDays",
        "EquivalentDays * DailyCompensation AS ProratedCompensation",
        "TotalCompensation AS StandardCompensation",
    )


def _union_of_spans(start: str, end: str) -> Column:
    """Aggregate a group's ``[start, end)`` minute ranges into a single array of hourly bitmasks."""
    return _build_hourly_expr(
        "array({})",
        ", ",
        lambda hour: f"bit_or({_minute_mask_for_hour(start, end, hour)})",
    )


def _minute_mask_for_hour(start: str | int, end: str | int, hour: int) -> str:
    start_mask, end_mask = (
        f"shiftleft(-1L, int(least(greatest({minute} - {60 * hour}, 0), 60)))"
        for minute in (start, end)
    )
    return f"{start_mask} & ~{end_mask}"


def _build_hourly_expr(
    template: str, separator: str, build_term: Callable[[int], str]
) -> Column:
    return expr(template.format(separator.join(map(build_term, range(24)))))
