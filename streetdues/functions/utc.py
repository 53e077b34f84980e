"""UTC date and timestamp helpers that are independent of the Spark session time zone."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    expr,
    floor,
    format_string,
    lit,
    pmod,
    quarter,
    timestamp_seconds,
    unix_seconds,
    year,
)

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400


def epoch_day(day: date) -> int:
    """Return the number of days from 1970-01-01 to ``day``."""
    return (day - date(1970, 1, 1)).days


def date_literal(day: date) -> Column:
    """Return ``day`` as a date literal. Unlike ``lit``, this supports years before 1000."""
    return expr(f"DATE'{day.isoformat()}'")


def start_of_day(day: date) -> Column:
    """Return the timestamp of midnight UTC at the start of ``day``."""
    return timestamp_seconds(lit(epoch_day(day) * SECONDS_PER_DAY))


def end_of_day(day: date) -> Column:
    """Return the exclusive end of ``day``, which is midnight UTC on the next day."""
    return timestamp_seconds(lit((epoch_day(day) + 1) * SECONDS_PER_DAY))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def second_of_day(timestamp: Column | str) -> Column:
    """Return the number of seconds since midnight UTC for a timestamp."""
    return pmod(unix_seconds(timestamp), lit(SECONDS_PER_DAY))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the whole seconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    return unix_seconds(end) - unix_seconds(start)


def quarter_name(day: Column | str) -> Column:
    """Format a date as its calendar quarter, such as ``2024Q1``."""
    return format_string("%04dQ%d", year(day), quarter(day))
