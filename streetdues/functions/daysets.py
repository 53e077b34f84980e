"""Sets of days represented as bitmaps.

A day set is an ``array<bigint>`` with one bit per day of a period, or six 64-bit words for a year.
The union of closures is then a ``bit_or`` with a small fixed-size buffer, which Spark partially
aggregates before the shuffle. Closures are never exploded into days, and each street shuffles one
row per map task, regardless of how many closures it has.

Arguments are column names, or Python dates for date literals.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, WindowSpec
from pyspark.sql.functions import array, bit_or, expr

from streetdues.functions.utc import epoch_day
from streetdues.policy import Period

WORD_DAYS = 64


def bit_range(low: str, high: str) -> str:
    """Return SQL for a 64-bit mask with bits ``low`` to ``high`` set. Out-of-range positions are ignored."""
    return (
        f"IF({low} > 63 OR {high} < 0, 0L,"
        f" shiftleft(-1L, greatest({low}, 0)) & shiftrightunsigned(-1L, 63 - least({high}, 63)))"
    )


class DaySets:
    """Expression builder for the day sets of one period. Sets never contain days outside the period."""

    def __init__(self, period: Period) -> None:
        start_day = epoch_day(period.first_day)
        self._origins = range(start_day, start_day + max(period.days, 1), WORD_DAYS)

    def union_of_ranges(self, start: str, end: str) -> Column:
        """Aggregate a group's date ranges, ``start`` to ``end`` inclusive, into one day set."""
        return _words_to_array(f"bit_or({word})" for word in self._range(start, end))

    def union(self, day_set: str) -> Column:
        """Aggregate a group's day sets into their union."""
        return _words_to_array(f"bit_or({word})" for word in self._words(day_set))

    def union_over(self, day_set: str, window: WindowSpec) -> Column:
        """Return the union of the day sets in the window frame. An empty frame yields null words."""
        return array(
            *(bit_or(expr(word)).over(window) for word in self._words(day_set))
        )

    def between(self, day_set: str, start: str | date, end: str | date) -> Column:
        """Return the subset from ``start`` to ``end`` inclusive, which is empty if ``end`` is earlier."""
        return _words_to_array(self._between(day_set, start, end))

    def difference(self, day_set: str, other_set: str) -> Column:
        """Return the days in ``day_set`` that are not in ``other_set``, which may be null."""
        pairs = zip(self._words(day_set), self._words(other_set))
        return _words_to_array(
            f"{word} & ~coalesce({other}, 0L)" for word, other in pairs
        )

    def either(self, day_set: str, other_set: str) -> Column:
        """Return the union of ``day_set`` and ``other_set``, treating null as empty."""
        pairs = zip(self._words(day_set), self._words(other_set))
        return _words_to_array(
            f"coalesce({word}, 0L) | coalesce({other}, 0L)" for word, other in pairs
        )

    def contains(self, day_set: str, day: str) -> Column:
        """Return true if the set contains ``day``, which must be within the period."""
        offset = _day_offset_sql(day, self._origins[0])
        return expr(
            f"getbit(`{day_set}`[int({offset} div {WORD_DAYS})], {offset} % {WORD_DAYS}) = 1"
        )

    def count(self, day_set: str) -> Column:
        """Count the days in the set."""
        return _count_set_bits(self._words(day_set))

    def count_between(self, day_set: str, start: str | date, end: str | date) -> Column:
        """Count the days in the set from ``start`` to ``end`` inclusive."""
        return _count_set_bits(self._between(day_set, start, end))

    def count_runs(self, day_set: str) -> Column:
        """Count the runs of consecutive days in the set."""
        words = self._words(day_set)
        return _count_set_bits(
            f"{word} & ~(shiftleft({word}, 1) | shiftrightunsigned({previous}, 63))"
            for word, previous in zip(words, ["0L", *words])
        )

    def dates(self, day_set: str) -> Column:
        """Convert the set to an ascending ``array<date>``."""
        date_arrays = (
            f"IF({word} = 0, array(), transform("
            f"filter(sequence({_lowest_set_bit_sql(word)}, {_highest_set_bit_sql(word)}), i -> getbit({word}, i) = 1),"
            f" i -> date_from_unix_date({origin} + i)))"
            for word, origin in zip(self._words(day_set), self._origins)
        )
        return expr(f"concat({', '.join(date_arrays)})")

    def earliest(self, day_set: str) -> Column:
        """Return the earliest date, or null for an empty set."""
        pairs = zip(self._words(day_set), self._origins)
        return _first_date(
            (word, f"{origin} + {_lowest_set_bit_sql(word)}") for word, origin in pairs
        )

    def latest(self, day_set: str) -> Column:
        """Return the latest date, or null for an empty set."""
        pairs = reversed(list(zip(self._words(day_set), self._origins)))
        return _first_date(
            (word, f"{origin} + {_highest_set_bit_sql(word)}") for word, origin in pairs
        )

    def _words(self, day_set: str) -> list[str]:
        return [f"`{day_set}`[{index}]" for index in range(len(self._origins))]

    def _range(self, start: str | date, end: str | date) -> list[str]:
        return [
            bit_range(_day_offset_sql(start, origin), _day_offset_sql(end, origin))
            for origin in self._origins
        ]

    def _between(self, day_set: str, start: str | date, end: str | date) -> list[str]:
        pairs = zip(self._words(day_set), self._range(start, end))
        return [f"{word} & {mask}" for word, mask in pairs]


def _day_offset_sql(day: str | date, origin: int) -> str:
    if isinstance(day, date):
        return f"({epoch_day(day) - origin})"
    return f"(unix_date(`{day}`) - ({origin}))"


def _lowest_set_bit_sql(word: str) -> str:
    return f"instr(reverse(bin({word})), '1') - 1"


def _highest_set_bit_sql(word: str) -> str:
    return f"length(bin({word})) - 1"


def _words_to_array(words: Iterable[str]) -> Column:
    return expr(f"array({', '.join(words)})")


def _count_set_bits(words: Iterable[str]) -> Column:
    return expr(f"bigint({' + '.join(f'bit_count({word})' for word in words)})")


def _first_date(candidates: Iterable[tuple[str, str]]) -> Column:
    cases = " ".join(f"WHEN {word} != 0 THEN {day}" for word, day in candidates)
    return expr(f"date_from_unix_date(CASE {cases} END)")
