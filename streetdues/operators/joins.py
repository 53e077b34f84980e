"""Joins that handle skewed keys.

Both join ``rows``, which may have hot keys, to a ``table`` with few rows per key. ``how`` is
``inner``, ``left``, ``left_semi`` or ``left_anti``. No broadcast hints are used: Spark broadcasts
a side that it finds small enough, and shuffles otherwise.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    element_at,
    explode_outer,
    expr,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from streetdues.operators.sketches import approx_top_values
from streetdues.session import input_bytes, shuffle_partitions, target_partition_bytes

# Keys with fewer rows are not worth salting.
MIN_HOT_KEY_ROWS = 1_000

# Any key outside the 1,000 most frequent accounts for less than 0.1% of all rows.
_MAX_SALTED_KEYS = 1_000
_SALTS_PER_TASK = 4


def lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    null_safe: bool = False,
) -> DataFrame:
    """Join to a typically small ``table``, allowing adaptive query execution (AQE) to handle skew.

    Null keys match each other only if ``null_safe`` is set.

    AQE splits a skewed partition only if both sides read directly from their own shuffle. An
    aggregation on the same key immediately before or after the join would share its partitioning
    and prevent the split. Adding a hash of the keys to the join condition forces dedicated
    shuffles for the join.
    """
    helper_cols = {"_route": xxhash64(*keys)}
    if null_safe:
        helper_cols["_keys"] = struct(*keys)
    rows = rows.withColumns(helper_cols)
    table = table.withColumns(helper_cols)
    if null_safe:
        return rows.join(table.drop(*keys), list(helper_cols), how).drop(*helper_cols)
    return rows.join(table, [*keys, *helper_cols], how).drop(*helper_cols)


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    salt_cols: Sequence[str],
    how: str = "inner",
    census: DataFrame | None = None,
) -> DataFrame:
    """Join two large DataFrames, salting hot keys without relying on the session's skew handling.

    A hot key's rows are salted by a hash of ``salt_cols``, with a salt count proportional to the key's
    frequency. Only the ``table`` rows of hot keys are replicated, once per salt.

    Hot keys are detected up front in one scan of the key columns, unless the total input is too small to
    overload a task. If ``rows`` is expensive to read, ``census`` can be a cheaper DataFrame with a similar
    key distribution. It affects only the partitioning, never the result.
    """
    salt_count = _estimate_salt_counts(rows if census is None else census, keys)
    if salt_count is None:
        return lookup(rows, table, keys, how)
    rows = rows.withColumn("_salt", pmod(F.hash(*salt_cols), salt_count))
    table = table.withColumn("_salt", explode_outer(sequence(lit(0), salt_count - 1)))
    return lookup(rows, table, [*keys, "_salt"], how).drop("_salt")


def _estimate_salt_counts(rows: DataFrame, keys: Sequence[str]) -> Column | None:
    """Estimate each key's salt count from a fixed-size sketch. Return None if no salting is needed."""
    size_bytes = input_bytes(rows)
    if (
        size_bytes is not None
        and size_bytes <= target_partition_bytes(rows.sparkSession) / _SALTS_PER_TASK
    ):
        return None
    key_hash = xxhash64(*keys)
    top_keys, total_rows = approx_top_values(
        rows, key_hash, _MAX_SALTED_KEYS
    ).collect()[0]
    rows_per_salt = max(
        MIN_HOT_KEY_ROWS,
        total_rows / (shuffle_partitions(rows.sparkSession) * _SALTS_PER_TASK),
    )
    salt_counts = {
        hashed: math.ceil(count / rows_per_salt)
        for hashed, count in top_keys
        if count > rows_per_salt
    }
    if not salt_counts:
        return None
    salt_count_map = expr(
        f"map({', '.join(f'{hashed}L, {n_salts}' for hashed, n_salts in salt_counts.items())})"
    )
    return when(
        key_hash.isin(list(salt_counts)), element_at(salt_count_map, key_hash)
    ).otherwise(1)
