"""Column expressions for monetary amounts and ratios."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnan,
    isnotnull,
    isnull,
    least,
    lit,
    when,
)

from streetdues.policy import Policy


def capped_amount(area: Column, rate: float, cap: float) -> Column:
    """Return ``area * rate``, limited to ``cap``. A null or NaN area yields the cap."""
    return least(area * float(rate), lit(float(cap)))


def daily_amount(area: Column, policy: Policy) -> Column:
    """Return the compensation per closed day under ``policy`` for a business with the given area."""
    amount = capped_amount(area, policy.rate, policy.cap)
    return amount if policy.pay_unknown_area else when(~is_null_or_nan(area), amount)


def positive_ratio(numerator: str, denominator: str) -> Column:
    """Divide one column by another, returning null if the denominator is null, zero or negative."""
    divisor = col(denominator)
    return when(divisor > 0, col(numerator) / divisor)


def round_to_cents(amount: Column | str) -> Column:
    """Round to two decimal places, the precision used for payments and therefore for comparisons."""
    return F.round(amount, 2)


def sum_or_zero(value: Column | str) -> Column:
    """Sum a column, returning 0 if there are no non-null values."""
    return coalesce(F.sum(value), lit(0))


def is_null_or_nan(number: Column) -> Column:
    """Return true if the value is null or NaN."""
    return isnull(number) | isnan(number)


def is_positive_finite(number: Column) -> Column:
    """Return true for positive finite values and false otherwise, including for null and NaN."""
    return isnotnull(number) & (number > 0) & (number < math.inf)
