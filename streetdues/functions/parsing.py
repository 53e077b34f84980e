"""Parsers that convert raw feed strings to typed values.

Malformed values become null, or fail the job if ``strict`` is set. Results do not depend on the
session's ANSI mode or time zone.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    floor,
    format_string,
    lit,
    nullif,
    raise_error,
    substring,
    trim,
    try_to_timestamp,
    when,
)

from streetdues.functions.utc import SECONDS_PER_DAY, epoch_day

# Timestamp formats of the closure feed and the business register, and the regexes that validate them.
CLOSURE_TIME_FORMAT = "dd/MM/yyyy H:mm"
REGISTER_TIME_FORMAT = "dd/MM/yyyy HH:mm:ss"
_TIME_PATTERNS = {
    CLOSURE_TIME_FORMAT: r"\A\d\d/\d\d/(?!0000)\d{4} \d\d?:\d\d\z",
    REGISTER_TIME_FORMAT: r"\A\d\d/\d\d/(?!0000)\d{4} \d\d:\d\d:\d\d\z",
}

_INTEGER_PATTERN = r"\A\s*[+-]?\d+\s*\z"


def parse_integer(text: Column, strict: bool = False) -> Column:
    """Parse a 32-bit integer from ASCII digits, allowing a sign and surrounding whitespace."""
    value = when(text.rlike(_INTEGER_PATTERN), text.try_cast("int"))
    return _raise_if_unparsed(value, text, "integer") if strict else value


def parse_timestamp(text: Column, time_format: str, strict: bool = False) -> Column:
    """Parse a valid UTC timestamp that exactly matches ``CLOSURE_TIME_FORMAT`` or ``REGISTER_TIME_FORMAT``.

    A regex validates the text first, as the format alone would accept signed years and hours of any width.
    """
    utc_timestamp = try_to_timestamp(concat(text, lit("Z")), lit(f"{time_format}X"))
    value = when(text.rlike(_TIME_PATTERNS[time_format]), utc_timestamp)
    return _raise_if_unparsed(value, text, "time") if strict else value


def extract_year_text(text: Column | str) -> Column:
    """Extract the four-character year, which is at the same position in both timestamp formats."""
    return substring(text, CLOSURE_TIME_FORMAT.index("yyyy") + 1, 4)


def epoch_millis_to_date(millis: Column) -> Column:
    """Convert epoch milliseconds to a UTC date, first truncating toward zero to whole seconds.

    The result is null for 0, the register's sentinel for "unknown", and for dates outside the years 1 to 9999.
    """
    epoch_days = floor((millis / 1000).cast("long") / SECONDS_PER_DAY)
    is_valid = (millis != 0) & epoch_days.between(
        epoch_day(date.min), epoch_day(date.max)
    )
    return when(is_valid, date_from_unix_date(epoch_days.try_cast("int")))


def null_numeric_sentinel(number: Column, value: int = 0) -> Column:
    """Replace a feed's numeric missing-value sentinel with null."""
    return nullif(number, lit(value))


def null_text_sentinel(text: Column, token: str = "0") -> Column:
    """Replace a feed's string missing-value sentinel with null, ignoring surrounding spaces."""
    return when(trim(text) != token, text)


def _raise_if_unparsed(value: Column, text: Column, type_name: str) -> Column:
    parse_error = raise_error(format_string(f"unreadable {type_name}: '%s'", text))
    return when(text.isNotNull() & value.isNull(), parse_error).otherwise(value)
