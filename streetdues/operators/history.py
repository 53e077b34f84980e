"""Build SCD Type 2 validity intervals from timestamped versions of an entity."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    equal_null,
    expr,
    floor,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
    unix_seconds,
)

from streetdues.functions.utc import SECONDS_PER_DAY
from streetdues.operators.joins import salted_join
from streetdues.sources.scratch import materialize, materialize_to_parquet

VERSIONS_PER_TASK = 10_000
SLICE_SECONDS = SECONDS_PER_DAY


def build_change_history(
    versions: DataFrame,
    key: str,
    time_col: str,
    tracked_cols: Sequence[str],
    versions_per_task: int = VERSIONS_PER_TASK,
    slice_seconds: int = SLICE_SECONDS,
) -> DataFrame:
    """Return each key's first version and every later version that changes a tracked column.

    ``versions`` must be unique by key and time, and both must be non-null. The result contains the key,
    ``Revision`` (1-based), the tracked columns, ``ValidFrom`` and ``ValidTo`` (exclusive, null for the
    current revision). Comparisons are null-safe, and NaN equals NaN.

    Regular keys use a single window partition. For hot keys with more than ``versions_per_task`` rows,
    changes are detected per time slice, and the slices are then merged using one summary row
    each. Both paths produce the same rows.
    """
    versions = materialize(versions.select(key, time_col, *tracked_cols))

    def build_unsliced_history(df: DataFrame) -> DataFrame:
        runs = _runs_within_slices(df, key, time_col, tracked_cols, lit(0))
        return runs.selectExpr(
            key, "_run AS Revision", "_state.*", "ValidFrom", "_until AS ValidTo"
        )

    def build_sliced_history(df: DataFrame) -> DataFrame:
        runs = _runs_within_slices(
            df,
            key,
            time_col,
            tracked_cols,
            floor(unix_seconds(time_col) / slice_seconds),
        )
        changes = runs.join(
            _compute_slice_boundaries(runs, key), [key, "_slice"]
        ).filter("_run > 1 OR NOT _continues")
        return changes.selectExpr(
            key,
            "int(_earlier + _run - int(_continues)) AS Revision",
            "_state.*",
            "ValidFrom",
            "coalesce(_until, _next_change) AS ValidTo",
        )

    hot_keys = versions.groupBy(key).count().filter(col("count") > versions_per_task)
    if hot_keys.isEmpty():
        return build_unsliced_history(versions)
    hot_keys = materialize_to_parquet(hot_keys)
    regular_versions, hot_versions = (
        salted_join(versions, hot_keys, [key], versions.columns, how)
        for how in ("left_anti", "left_semi")
    )
    return build_unsliced_history(regular_versions).unionByName(
        build_sliced_history(hot_versions)
    )


def _runs_within_slices(
    versions: DataFrame,
    key: str,
    time_col: str,
    tracked_cols: Sequence[str],
    time_slice: Column,
) -> DataFrame:
    """Keep the first version of each run of identical states, numbered per key and slice in ``_run``."""
    window = Window.partitionBy(key, "_slice").orderBy("ValidFrom")
    return (
        versions.select(
            key,
            time_slice.alias("_slice"),
            col(time_col).alias("ValidFrom"),
            struct(*tracked_cols).alias("_state"),
        )
        .withColumn("_before", lag("_state").over(window))
        .filter("NOT _state <=> _before")
        .withColumns(
            {
                "_run": row_number().over(window),
                "_until": lead("ValidFrom").over(window),
            }
        )
    )


def _compute_slice_boundaries(runs: DataFrame, key: str) -> DataFrame:
    """Compute the boundary metadata needed to merge each key's time slices.

    ``_continues`` is true if the slice starts in the previous slice's final state, ``_earlier``
    counts the revisions in preceding slices, and ``_next_change`` is the time of the first later change.
    """
    window = Window.partitionBy(key).orderBy("_slice")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    following_window = (
        Window.partitionBy(key)
        .orderBy(desc("_slice"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    slices = runs.groupBy(key, "_slice").agg(
        F.max("_run").alias("_runs"),
        min_by("_state", "_run").alias("_opening"),
        max_by("_state", "_run").alias("_closing"),
        F.min("ValidFrom").alias("_first_start"),
        F.min("_until").alias("_second_start"),
    )
    revision_count = expr("_runs - int(_continues)")
    first_change = expr("IF(_continues, _second_start, _first_start)")
    return slices.withColumn(
        "_continues", equal_null("_opening", lag("_closing").over(window))
    ).select(
        key,
        "_slice",
        "_continues",
        coalesce(F.sum(revision_count).over(preceding_window), lit(0)).alias(
            "_earlier"
        ),
        F.min(first_change).over(following_window).alias("_next_change"),
    )
