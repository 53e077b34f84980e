"""Incrementally update compensation from the closure feed and, optionally, the business register feed.

Each micro-batch reprices only the affected streets (see ``plans.incremental``) and is safe to retry
after a failure. A late-arriving period can supersede the selected one, so amounts may also decrease.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from streetdues.plans import calendars, gold
from streetdues.plans.incremental import (
    PREMISES_COLUMNS,
    periods_table,
    recount_streets,
    reprice,
)
from streetdues.plans.silver import clean_closures, prefilter_by_year
from streetdues.policy import STANDARD, Policy
from streetdues.sources.feeds import BUSINESS_PAGES, RAW_CLOSURES
from streetdues.sources.scratch import materialize, staged
from streetdues.sources.warehouse import Table, Warehouse
from streetdues.streaming.ingest import running_latest_versions
from streetdues.streaming.runtime import (
    AVAILABLE_NOW,
    Pace,
    start_stream,
    foreach_batch_writer,
)

STREET_PAYOUTS = Table("gold", "street_compensation_stream", bucket_by="StreetName")
BUSINESS_PAYOUTS = Table("gold", "business_compensation_stream", bucket_by="StreetName")

_EXPOSURE = Table(
    "gold", f"{STREET_PAYOUTS.name}_exposure", bucket_by="StreetName", listed=False
)
_REGISTER = Table(
    "gold", f"{BUSINESS_PAYOUTS.name}_register", bucket_by="BusinessId", listed=False
)


def start_street_compensation(
    warehouse: Warehouse,
    data_dir: str,
    businesses: DataFrame,
    pace: Pace = AVAILABLE_NOW,
    policy: Policy = STANDARD,
) -> list[StreamingQuery]:
    """Start a stream that updates street totals against a snapshot of ``businesses`` taken on the first start."""
    warehouse.replace_buckets(
        gold.street_exposure(businesses, policy), _EXPOSURE, run="first start"
    )

    def process_batch(periods_df: DataFrame, _: int) -> None:
        periods_df = materialize(calendars.distinct_closure_streets(periods_df, policy))
        period_buckets = warehouse.open_buckets(
            periods_table(STREET_PAYOUTS), periods_df
        )
        selected_periods_df, closed_days_df = recount_streets(
            period_buckets.rows, periods_df, policy
        )
        changed_df = closed_days_df.filter("Changed")
        totals_df = gold.price_streets(
            warehouse.open_buckets(_EXPOSURE, changed_df).rows, changed_df
        )
        warehouse.open_buckets(STREET_PAYOUTS, changed_df, like=totals_df).upsert(
            totals_df
        )
        period_buckets.replace(selected_periods_df)

    writer = foreach_batch_writer(
        _stream_candidate_periods(warehouse, data_dir, pace, policy), process_batch
    )
    return [
        start_stream(
            writer,
            warehouse,
            STREET_PAYOUTS.name,
            pace,
            policy,
            RAW_CLOSURES.location(data_dir),
        )
    ]


def start_business_compensation(
    warehouse: Warehouse,
    data_dir: str,
    pace: Pace = AVAILABLE_NOW,
    policy: Policy = STANDARD,
) -> list[StreamingQuery]:
    """Start a stream that updates business totals from both feeds, regardless of arrival order.

    Both feeds run through one query, so the table has a single writer and a single checkpoint.
    """

    def process_batch(batch_df: DataFrame, _: int) -> None:
        # Each file holds rows from one feed. Parquet pushdown can skip the other feed on a flag, but not on a null struct.
        flagged_df = batch_df.selectExpr("*", "Period IS NOT NULL AS IsPeriod")
        # AQE is disabled in the stream's own session, so it neither coalesces shuffle partitions nor splits skewed streets.
        with staged(flagged_df, warehouse.spark) as updates_df:
            periods_df = updates_df.filter("IsPeriod").select("Period.*")
            premises_df = updates_df.filter("NOT IsPeriod").select("Premises.*")
            reprice(
                warehouse,
                periods_df,
                premises_df,
                warehouse.open_buckets(_REGISTER, premises_df),
                policy,
                BUSINESS_PAYOUTS,
            )

    writer = foreach_batch_writer(
        _stream_updates(warehouse, data_dir, pace, policy), process_batch
    )
    return [
        start_stream(
            writer,
            warehouse,
            BUSINESS_PAYOUTS.name,
            pace,
            policy,
            BUSINESS_PAGES.location(data_dir),
        )
    ]


def _stream_candidate_periods(
    warehouse: Warehouse, data_dir: str, pace: Pace, policy: Policy
) -> DataFrame:
    raw_df = RAW_CLOSURES.read_stream(warehouse.spark, data_dir, **pace.source_options)
    return calendars.candidate_periods(
        clean_closures(prefilter_by_year(raw_df, policy.period)), policy
    )


def _stream_updates(
    warehouse: Warehouse, data_dir: str, pace: Pace, policy: Policy
) -> DataFrame:
    """Union both feeds. Each row holds either a ``Period`` or the ``Premises`` of a business's latest version."""
    pages_df = BUSINESS_PAGES.read_stream(
        warehouse.spark, data_dir, **pace.source_options
    )
    premises_df = running_latest_versions(pages_df, PREMISES_COLUMNS).drop(
        "VersionsSeen"
    )
    periods_df = _stream_candidate_periods(warehouse, data_dir, pace, policy)
    return periods_df.selectExpr("struct(*) AS Period").unionByName(
        premises_df.selectExpr("struct(*) AS Premises"), allowMissingColumns=True
    )
