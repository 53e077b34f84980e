"""Batch upserts that maintain one current row per business and per closure record.

Both tables are bucketed by key, and a merge reads and overwrites only the buckets its batch touches.
It keeps the highest-ranked row per key, so it is idempotent and can be rerun with additional rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import nullcontext
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, equal_null, lit, struct

from streetdues.functions.utc import quarter_name, utc_date
from streetdues.plans import silver
from streetdues.session import run_concurrently
from streetdues.sources.feeds import Feed
from streetdues.sources.scratch import staged, staged_apart
from streetdues.sources.warehouse import Table, Warehouse

CURRENT_BUSINESSES = Table("silver", "business_current", bucket_by="BusinessId")
CURRENT_CLOSURES = Table("silver", "street_closures_current", bucket_by="ObjectId")
CLOSURES_WITHOUT_ID = Table("silver", "street_closures_without_id")


def iter_quarterly_batches(
    df: DataFrame, feed: Feed, cutoff: date
) -> Iterator[tuple[str, DataFrame]]:
    """Yield rows that arrived before ``cutoff`` as batch ``initial``, then one batch per later quarter."""
    yield "initial", df.filter(feed.arrived_before(cutoff))
    with staged_apart(
        df.filter(~feed.arrived_before(cutoff)), quarter_name(utc_date(feed.arrival))
    ) as quarter_paths:
        for quarter, path in quarter_paths.items():
            yield quarter, df.sparkSession.read.schema(df.schema).parquet(path)


def filter_newer_businesses(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the ``incoming`` businesses that are missing from ``existing`` or supersede the version there."""
    version_rank = struct(*silver.VERSION_ORDER_COLUMNS)
    existing_ranks = existing.select(
        col("BusinessId").alias("StoredId"), version_rank.alias("StoredRank")
    )
    is_stale = equal_null("BusinessId", "StoredId") & (
        col("StoredRank") >= version_rank
    )
    return incoming.join(existing_ranks, is_stale, "left_anti")


def merge_business_pages(warehouse: Warehouse, pages: DataFrame, batch_id: str) -> None:
    """Upsert register pages into the current businesses table, tagging changed rows with ``batch_id``.

    Stale versions and duplicates are ignored, so batches may arrive in any order.
    """
    with staged(
        silver.clean_businesses(pages).withColumn("LastBatch", lit(batch_id))
    ) as incoming:
        buckets = warehouse.open_buckets(CURRENT_BUSINESSES, incoming)
        with staged(filter_newer_businesses(incoming, buckets.rows)) as changed:
            buckets.upsert(changed)


def current_closures(records: DataFrame) -> DataFrame:
    """Return the most recently landed record per ``ObjectId``, with the time the ID was first seen.

    Ties on landing time are broken by latest end, then latest start.
    """
    order_cols = ["LandedAt", silver.END, silver.START]
    value_cols = [
        name
        for name in records.columns
        if name not in (*order_cols, "ObjectId", "FirstLandedAt")
    ]
    merged = records.groupBy("ObjectId").agg(
        F.max(struct(*order_cols, *value_cols)).alias("Latest"),
        F.min("FirstLandedAt").alias("FirstLandedAt"),
    )
    return merged.select("*", "Latest.*").select(*records.columns)


def merge_closure_corrections(
    warehouse: Warehouse, raw_closures: DataFrame, batch_id: str
) -> None:
    """Merge raw closure rows into the current closures table.

    Rows with a null ID go to a side table, overwriting any rows previously written for ``batch_id``.
    """
    closures = silver.clean_closures(raw_closures, keep=["landed_at"]).selectExpr(
        "* EXCEPT (landed_at)", "landed_at AS LandedAt"
    )

    def merge_records() -> None:
        records = closures.filter("ObjectId IS NOT NULL").withColumn(
            "FirstLandedAt", col("LandedAt")
        )
        # Stage the records for a merge, which reads them several times; the initial load reads them only once.
        with (
            staged(records)
            if warehouse.exists(CURRENT_CLOSURES)
            else nullcontext(records)
        ) as incoming:
            buckets = warehouse.open_buckets(CURRENT_CLOSURES, incoming)
            buckets.merge(
                incoming,
                lambda existing: current_closures(incoming.unionByName(existing)),
            )

    def write_records_without_id() -> None:
        warehouse.overwrite_parts(
            {batch_id: closures.filter("ObjectId IS NULL")}, CLOSURES_WITHOUT_ID
        )

    run_concurrently(warehouse.spark, merge_records, write_records_without_id)
