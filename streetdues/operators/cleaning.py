"""Row-level cleaning transformations. None of them triggers a shuffle."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, isnotnull, lit, nullif, trim


def trim_columns(rows: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Trim leading and trailing spaces (U+0020 only) from ``columns``. Blanks become empty strings, not null."""
    return rows.withColumns({name: trim(name) for name in columns})


def blank_to_null(rows: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Trim ``columns`` (all string columns by default) and replace empty strings with null."""
    if columns is None:
        columns = [name for name, dtype in rows.dtypes if dtype == "string"]
    empty = lit("")
    return rows.withColumns({name: nullif(trim(name), empty) for name in columns})


def fill_from(rows: DataFrame, target: str, fallback: str) -> DataFrame:
    """Fill nulls in the ``target`` column from the ``fallback`` column."""
    return rows.withColumn(target, coalesce(target, fallback))


def compute_once(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add an optimizer barrier so that the expensive ``columns`` are evaluated once. The data is unchanged.

    Predicate pushdown inlines a projection's expressions into the filter, so a parsed value would be
    parsed again for every predicate on it. Spark cannot push these predicates below a generator.
    """
    passthrough_columns = [name for name in rows.columns if name not in columns]
    with_barrier = rows.selectExpr(
        *passthrough_columns, f"inline(array(struct({', '.join(columns)})))"
    )
    return with_barrier.selectExpr(*rows.columns)


def all_not_null(columns: Iterable[str]) -> Column:
    """Build a predicate that is true where all ``columns`` are non-null."""
    return reduce(operator.and_, map(isnotnull, columns))


def any_not_null(columns: Iterable[str]) -> Column:
    """Build a predicate that is true where any of ``columns`` is non-null, including NaN and empty strings."""
    return reduce(operator.or_, map(isnotnull, columns))


def drop_if_any_null(rows: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Drop rows where any of ``columns`` is null."""
    return rows.filter(all_not_null(columns))


def drop_if_all_null(rows: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Drop rows where all ``columns`` are null.

    Filters on a precomputed flag. Given a wide OR over aliased columns, constraint propagation would derive
    one constraint for every subset of them, which takes longer than running a small query.
    """
    flagged = compute_once(
        rows.withColumn("_present", any_not_null(columns)), ["_present"]
    )
    return flagged.filter("_present").drop("_present")
