"""Top-N rows per key, global row numbers and running totals.

An unpartitioned window would send every row through one task. Global operators instead range-partition
the rows, process each partition in its own task, and collect only per-partition totals to compute
offsets. The partitioned data is checkpointed so that retried tasks see the same partition boundaries.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc_nulls_last,
    get,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    zeroifnull,
)

from streetdues.sources.scratch import materialize

# The lower 33 bits of monotonically_increasing_id() hold the row index within a partition.
_ROW_INDEX_MASK = 2**33 - 1


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows per key, with a 1-based row number in ``rank_col``.

    Spark applies the limit in every map task before the shuffle, so a hot key shuffles at most
    ``n`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= n)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest ``order_by`` values.

    Null keys form one group. A null in ``order_by`` ranks below every value.
    """
    newest_first = [desc_nulls_last(column) for column in order_by]
    return top_n_per_key(df, keys, newest_first, 1, "_rank").drop("_rank")


def add_row_numbers(
    df: DataFrame, order_by: Sequence[Column], rank_col: str
) -> DataFrame:
    """Add a global 1-based row number in ``rank_col`` using one shuffle. ``order_by`` must have no ties."""
    local_index = monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK)
    ordered = _range_partition(df, order_by).sortWithinPartitions(*order_by)
    partitioned = materialize(ordered.withColumn(rank_col, local_index + 1))
    offsets = _compute_partition_offsets(partitioned, {rank_col: lit(1)})
    return partitioned.withColumn(rank_col, offsets[rank_col] + col(rank_col)).drop(
        "_range"
    )


def add_running_totals(
    df: DataFrame, order_by: Sequence[Column], totals: Mapping[str, Column]
) -> DataFrame:
    """Add a running total, including the current row, for each named expression in ``totals``.

    ``order_by`` must have no ties, which also prevents equal values from skewing a partition.
    """
    partitioned = materialize(_range_partition(df, order_by))
    offsets = _compute_partition_offsets(partitioned, totals)
    window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = {
        name: offsets[name] + F.sum(zeroifnull(value)).over(window)
        for name, value in totals.items()
    }
    return partitioned.withColumns(running_totals).drop("_range")


def _range_partition(df: DataFrame, order_by: Sequence[Column]) -> DataFrame:
    return df.repartitionByRange(*order_by).withColumn("_range", spark_partition_id())


def _compute_partition_offsets(
    partitioned: DataFrame, values: Mapping[str, Column]
) -> dict[str, Column]:
    """Return, for each expression in ``values``, a column with its sum over all preceding partitions."""
    sums = (F.sum(zeroifnull(value)).alias(name) for name, value in values.items())
    subtotals = {
        row["_range"]: row for row in partitioned.groupBy("_range").agg(*sums).collect()
    }

    def build_offset(name: str) -> Column:
        amounts = (
            subtotals[i][name] if i in subtotals else 0
            for i in range(max(subtotals, default=0))
        )
        return get(lit(list(accumulate(amounts, initial=0))), "_range")

    return {name: build_offset(name) for name in values}
