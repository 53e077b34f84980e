"""Fixed-size sketches for approximate aggregation over any number of rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, zeroifnull

_TASKS_PER_LANE = 1024


def approx_top_values(df: DataFrame, value: Column, count: int) -> DataFrame:
    """Estimate the ``count`` most frequent values.

    The result is one row, with the values and their estimated counts in ``Top`` and the exact row count
    in ``Total``.

    Each task builds a frequent-items sketch, so raw values are not shuffled. Sketches are merged in groups of
    partitions (lanes), so no task receives them all. Each estimate is off by less than ``2 / count`` of all rows.
    """
    lane_values = df.select(
        value.alias("value"),
        expr(f"spark_partition_id() div {_TASKS_PER_LANE} AS lane"),
    )
    lane_summaries = lane_values.groupBy("lane").agg(
        expr(f"approx_top_k(value, {count}, {4 * count})"), F.count("*")
    )
    return (
        lane_summaries.toDF("lane", "top", "total")
        .repartition(1)
        .selectExpr("total", "posexplode_outer(top) AS (place, found)")
        .groupBy("found.item")
        .agg(
            F.sum("found.count").alias("count"),
            expr("sum(IF(place > 0, 0, total)) AS total"),
        )
        .agg(
            expr("collect_list(struct(item, count)) FILTER (WHERE count > 0)"),
            zeroifnull(F.sum("total")),
        )
        .toDF("Found", "Total")
        .selectExpr(
            f"slice(array_sort(Found, (a, b) -> int(sign(b.count - a.count))), 1, {count}) AS Top",
            "Total",
        )
    )
