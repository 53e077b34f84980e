"""Emit each closed (street, date) pair exactly once, when the first closure covering it arrives."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode_outer
from pyspark.sql.streaming import StreamingQuery

from streetdues.functions.daysets import DaySets
from streetdues.plans.calendars import build_calendars_from_periods, candidate_periods
from streetdues.plans.silver import clean_closures, prefilter_by_year
from streetdues.policy import STANDARD, Policy
from streetdues.sources.feeds import RAW_CLOSURES
from streetdues.sources.scratch import materialize
from streetdues.sources.warehouse import Table, Warehouse
from streetdues.streaming.runtime import (
    AVAILABLE_NOW,
    Pace,
    start_stream,
    foreach_batch_writer,
)

ANNOUNCED_DAYS = Table("gold", "announced_street_days")
ANNOUNCED_CALENDARS = Table(
    "gold", "announced_street_calendars", bucket_by="StreetName", listed=False
)


def announce_days(
    warehouse: Warehouse, raw: DataFrame, batch: int, policy: Policy = STANDARD
) -> None:
    """Append the closed (street, date) pairs in this batch that have not been announced yet.

    All periods of a closure are included because announcements cannot be retracted. Announced
    dates are tracked in one calendar per street. Streaming deduplication would instead keep a
    state key per street and date, and send all duplicates of a hot key to a single task.

    Dates are written under the batch ID ``batch`` before the calendars are updated, so retrying
    a failed batch neither loses nor duplicates a date.
    """
    day_sets = DaySets(policy.period)
    closures_df = clean_closures(prefilter_by_year(raw, policy.period))
    incoming_df = materialize(
        build_calendars_from_periods(candidate_periods(closures_df, policy), policy)
    )
    calendar_buckets = warehouse.open_buckets(
        ANNOUNCED_CALENDARS,
        incoming_df.selectExpr("StreetName", "Calendar AS Announced"),
    )
    joined_df = incoming_df.join(calendar_buckets.rows, "StreetName", "left")
    changed_df = materialize(
        joined_df.withColumn(
            "Fresh", day_sets.difference("Calendar", "Announced")
        ).filter(day_sets.count("Fresh") > 0)
    )
    new_days_df = changed_df.select(
        "StreetName", explode_outer(day_sets.dates("Fresh")).alias("ClosureDate")
    )
    warehouse.append_batch(new_days_df, ANNOUNCED_DAYS, batch)
    calendar_buckets.upsert(
        changed_df.select(
            "StreetName", day_sets.either("Fresh", "Announced").alias("Announced")
        )
    )


def start_closed_street_days(
    warehouse: Warehouse,
    data_dir: str,
    pace: Pace = AVAILABLE_NOW,
    policy: Policy = STANDARD,
) -> list[StreamingQuery]:
    """Run ``announce_days`` on every micro-batch of the closure feed."""
    raw = RAW_CLOSURES.read_stream(warehouse.spark, data_dir, **pace.source_options)
    writer = foreach_batch_writer(raw, partial(announce_days, warehouse, policy=policy))
    return [
        start_stream(
            writer,
            warehouse,
            ANNOUNCED_DAYS.name,
            pace,
            policy,
            RAW_CLOSURES.location(data_dir),
        )
    ]
