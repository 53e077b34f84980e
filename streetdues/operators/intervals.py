"""Operators on date and timestamp intervals."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    bit_count,
    bit_or,
    col,
    explode,
    expr,
    floor,
    greatest,
    inline,
    isnotnull,
    lead,
    least,
    lit,
    sequence,
    struct,
    timestamp_seconds,
    unix_date,
    unix_seconds,
    when,
)

from streetdues.functions.daysets import WORD_DAYS, bit_range
from streetdues.functions.utc import date_literal, end_of_day, start_of_day, utc_date
from streetdues.policy import Period


def find_inverted_intervals(df: DataFrame, start: str, end: str) -> DataFrame:
    """Return the rows whose interval ends before it starts."""
    return df.filter(col(end) < col(start))


def overlaps_period(
    start: str, end: str, period: Period, whole_last_day: bool
) -> Column:
    """Return a predicate for timestamp intervals that overlap ``period``.

    The start must be at or before 00:00 on the last day, or before that day ends if ``whole_last_day``
    is set. Both columns are compared with literals to allow predicate pushdown.
    """
    if period.days == 0:
        return lit(False)
    if whole_last_day:
        starts_by_cutoff = col(start) < end_of_day(period.last_day)
    else:
        starts_by_cutoff = col(start) <= start_of_day(period.last_day)
    return starts_by_cutoff & (col(end) >= start_of_day(period.first_day))


def clip_to_period(start: str, end: str, period: Period) -> tuple[Column, Column]:
    """Return the UTC start and end dates, clipped to the period's first and last day respectively."""
    return (
        greatest(utc_date(start), date_literal(period.first_day)),
        least(utc_date(end), date_literal(period.last_day)),
    )


def explode_days(
    df: DataFrame, start: Column | str, end: Column | str, output_col: str
) -> DataFrame:
    """Explode each inclusive date range into one row per day. The bounds may be in either order."""
    return df.withColumn(output_col, explode(sequence(start, end)))


def count_covered_days(
    df: DataFrame, keys: Sequence[str], ranges: Mapping[str, tuple[str, str]]
) -> DataFrame:
    """Count the distinct days covered by each key's date ranges.

    ``ranges`` maps each output column to two date columns, which may be in either order or both be
    null. Ranges are split into 64-day bitmasks and combined with bitwise OR. Unlike a day set, this
    needs no predefined period, at the cost of a second, much smaller shuffle.
    """
    dates = array(
        *(unix_date(name) for date_cols in ranges.values() for name in date_cols)
    )
    blocks = sequence(
        *(
            floor(bound_fn(dates) / WORD_DAYS).cast("int")
            for bound_fn in (array_min, array_max)
        )
    )

    def build_day_mask(date_cols: tuple[str, str]) -> Column:
        offsets = ", ".join(
            f"unix_date(`{name}`) - _block * {WORD_DAYS}" for name in date_cols
        )
        return when(
            isnotnull(date_cols[0]),
            expr(bit_range(f"least({offsets})", f"greatest({offsets})")),
        )

    return (
        df.withColumn("_block", explode(blocks))
        .groupBy(*keys, "_block")
        .agg(
            *(
                bit_or(build_day_mask(date_cols)).alias(name)
                for name, date_cols in ranges.items()
            )
        )
        .groupBy(*keys)
        .agg(*(F.sum(bit_count(name)).alias(name) for name in ranges))
    )


def slice_ranges(
    ranges: DataFrame,
    keys: Sequence[str],
    start: Column,
    stop: Column,
    slice_seconds: int,
) -> DataFrame:
    """Split time ranges at every multiple of ``slice_seconds``.

    The result contains the keys, ``Slice``, ``Start`` and ``Stop``. No segment crosses a slice
    boundary, so the slices of a hot key can be processed by separate tasks.
    """
    first = floor(unix_seconds(start) / slice_seconds)
    last = floor((unix_seconds(stop) - 1) / slice_seconds)
    slice_start = col("Slice") * slice_seconds
    return ranges.withColumn("Slice", explode(sequence(first, last))).select(
        *keys,
        "Slice",
        greatest(start, timestamp_seconds(slice_start)).alias("Start"),
        least(stop, timestamp_seconds(slice_start + slice_seconds)).alias("Stop"),
    )


def compute_overlap_segments(
    ranges: DataFrame, keys: Sequence[str], start: Column, stop: Column
) -> DataFrame:
    """Split each key's timeline at every range boundary and count the ranges covering each segment.

    Ranges include ``start`` and exclude ``stop``. The result contains the keys, ``From``, ``Until`` and
    ``Depth``. Gaps have depth 0, as does the final open-ended segment, whose ``Until`` is null.

    Deltas at the same time are summed before the window is applied. Each window partition therefore has
    one row per distinct boundary (at most 367 for the days of a year), however many ranges the key has.
    """
    deltas = array(
        struct(start.alias("From"), lit(1).alias("Step")),
        struct(stop.alias("From"), lit(-1).alias("Step")),
    )
    window = Window.partitionBy(*keys).orderBy("From")
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        ranges.select(*keys, inline(deltas))
        .groupBy(*keys, "From")
        .agg(F.sum("Step").alias("Step"))
        .select(
            *keys,
            "From",
            lead("From").over(window).alias("Until"),
            F.sum("Step").over(running_window).alias("Depth"),
        )
    )
