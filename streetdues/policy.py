"""Compensation policy: the eligible period, rates and edge-case handling."""

from __future__ import annotations

import calendar
import hashlib
from collections.abc import Iterable
from dataclasses import dataclass, replace
from datetime import date


@dataclass(frozen=True)
class Period:
    """An inclusive range of UTC dates. The range is empty if it ends before it starts."""

    first_day: date
    last_day: date

    @classmethod
    def year(cls, year: int) -> Period:
        return cls(date(year, 1, 1), date(year, 12, 31))

    @classmethod
    def spanning(cls, periods: Iterable[Period]) -> Period | None:
        """Return the shortest period that contains all ``periods``, or None if the input is empty."""
        boundary_dates = [
            day for period in periods for day in (period.first_day, period.last_day)
        ]
        return cls(min(boundary_dates), max(boundary_dates)) if boundary_dates else None

    @property
    def days(self) -> int:
        return max(0, (self.last_day - self.first_day).days + 1)

    @property
    def label(self) -> str:
        """Table name suffix: the year for a full calendar year, otherwise the start and end dates."""
        if self == Period.year(self.first_day.year):
            return str(self.first_day.year)
        return f"{self.first_day:%Y%m%d}_{self.last_day:%Y%m%d}"

    def months(self) -> list[Period]:
        """Return the full calendar months that overlap the period, in chronological order."""
        first_month, last_month = (
            day.year * 12 + day.month - 1 for day in (self.first_day, self.last_day)
        )
        month_starts = (
            date(index // 12, index % 12 + 1, 1)
            for index in range(first_month, last_month + 1)
        )
        return [
            Period(
                start,
                start.replace(day=calendar.monthrange(start.year, start.month)[1]),
            )
            for start in month_starts
        ]


@dataclass(frozen=True)
class Policy:
    """Compensation rules. A business receives ``min(area * rate, cap)`` once per day its street is closed.

    Attributes:
        period: Date range eligible for compensation.
        rate: Amount per square metre per day.
        cap: Maximum daily compensation per business.
        whole_last_day: Include closures that start at any time on the last day. If False, the
            start time cutoff is 00:00 on that day.
        pay_unknown_area: Pay the cap when the area is null or NaN. If False, the amount is null.
        drop_inverted: Exclude closures that end before they start. If False, the days between
            the two timestamps count as closed.
        all_periods: Count every period per closure ID and street. If False, count only the earliest.
    """

    period: Period = Period.year(2023)
    rate: float = 100.0
    cap: float = 10_000.0
    whole_last_day: bool = False
    pay_unknown_area: bool = True
    drop_inverted: bool = False
    all_periods: bool = False

    @property
    def digest(self) -> str:
        """Short hash that identifies the policy behind a stored result. Equal policies have the same hash."""
        canonical_repr = repr(replace(self, rate=float(self.rate), cap=float(self.cap)))
        return hashlib.sha256(canonical_repr.encode()).hexdigest()[:16]

    def corrected(self) -> Policy:
        """Return a copy with the same period, rate and cap that handles edge cases as the written rules intend."""
        return replace(
            self,
            whole_last_day=True,
            pay_unknown_area=False,
            drop_inverted=True,
            all_periods=True,
        )


STANDARD = Policy()
